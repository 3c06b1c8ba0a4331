"""Recurring suspicious patterns and the employees and terminals involved."""
