"""Feature tables and other metrics derived from sale lines."""
