"""PySpark jobs that ingest retail product and customer data into data lake tables."""

__version__ = "0.1.0"
