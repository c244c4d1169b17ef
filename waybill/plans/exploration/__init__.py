"""Short exploratory queries that run directly against the operational tables."""
