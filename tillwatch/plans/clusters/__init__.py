"""Behaviour clustering."""
