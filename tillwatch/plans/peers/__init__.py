"""Peer comparisons and outlier detection."""
