"""Risk scores and derived reports."""
