"""Batch jobs and reports, one package per subject area.

In each package, the job modules take DataFrames and locations. `queries` runs them against a
landing folder, and `sql` defines the equivalent DuckDB queries that the tests use as a reference.
"""
