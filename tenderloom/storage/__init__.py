"""Storage layer: shared scratch tables, transactional Parquet stores and CSV exports."""
