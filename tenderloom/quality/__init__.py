"""Data quality checks for extracts and models: profiling, constraints, dependencies and data loss in normalisation."""
