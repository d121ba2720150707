"""Batch jobs that read and write stored data. Each is safe to rerun after a failure."""
