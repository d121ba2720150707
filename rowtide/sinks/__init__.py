"""Sinks for publishing change records."""
