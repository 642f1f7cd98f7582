"""Cleaning and auditing deliveries before they are loaded."""
