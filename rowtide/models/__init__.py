"""Models learned from change and probe history."""
