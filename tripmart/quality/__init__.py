"""Data quality: referential integrity, validation, conflicts, duplicates and reconciliation."""
