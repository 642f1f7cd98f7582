"""Exact analyses of the stored star schema that the dashboard does not cover."""
