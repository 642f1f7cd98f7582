SELECT * EXCLUDE (sound) FROM kept_rows WHERE quantidade IS NOT NULL
