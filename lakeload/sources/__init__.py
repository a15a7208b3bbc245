"""Readers for landing tables, input files and inbox folders."""
