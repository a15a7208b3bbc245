"""Jobs that convert a table's format or layout without changing its data."""
