"""Jobs that load product deliveries into the catalog."""
