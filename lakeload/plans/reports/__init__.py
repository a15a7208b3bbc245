"""Current and historical catalog reports built from the product feed."""
