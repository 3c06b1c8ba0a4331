"""Retail loss-prevention analytics on Spark: detect and explain employee and till anomalies."""

from tillwatch.session import build_session
from tillwatch.settings import Settings
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.readers import InputError, Source

__all__ = ["InputError", "Inputs", "Settings", "Source", "build_session"]
