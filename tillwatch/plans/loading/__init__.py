"""Export ingestion and incremental table updates."""
