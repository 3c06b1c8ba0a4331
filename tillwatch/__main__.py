"""CLI entry point for ``python -m tillwatch``."""

import sys

from tillwatch.cli import main

sys.exit(main())
