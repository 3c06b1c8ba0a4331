"""Table readers, schemas, writers and storage."""
