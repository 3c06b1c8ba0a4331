"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run the actions in a thread pool and return their results in argument order.

    All actions finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
