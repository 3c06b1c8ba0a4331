"""Skew-tolerant distributed ranks, quantiles, running totals and model fitting."""
