"""Storage layer: shared directories, Parquet outputs and versioned tables."""
