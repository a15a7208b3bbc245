"""Customer table loads, change history and data quality checks on incoming batches."""
