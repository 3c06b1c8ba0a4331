"""Supervised models trained on confirmed fraud labels."""
