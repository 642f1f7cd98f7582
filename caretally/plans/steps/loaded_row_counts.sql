SELECT arquivo_id, count(*) AS row_count FROM kept_rows WHERE quantidade IS NOT NULL GROUP BY ALL
