"""Evaluation of risk scores against confirmed fraud labels."""
