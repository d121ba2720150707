"""Data sources: stored tables, change topics and databases."""
