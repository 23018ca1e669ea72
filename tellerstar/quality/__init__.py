"""Data quality: profiling, constraint checks and row reconciliation."""
