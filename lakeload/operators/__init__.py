"""Generic DataFrame transformations with no product or customer business logic."""
