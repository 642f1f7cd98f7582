"""Storage maintenance for the star schema: reset, file layout and export to a database."""
