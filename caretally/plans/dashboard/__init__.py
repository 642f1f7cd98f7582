"""Dashboard queries for a single filter selection or a table of requests."""
