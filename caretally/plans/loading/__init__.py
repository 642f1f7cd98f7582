"""Loading extracts into the warehouse."""
