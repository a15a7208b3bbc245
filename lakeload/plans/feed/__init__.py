"""Data quality checks that profile the product feed and preview the effect of loading it."""
