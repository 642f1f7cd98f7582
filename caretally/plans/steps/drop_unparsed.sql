SELECT arquivo_id, linha, cnes_codigo, quantidade FROM kept_rows WHERE quantidade IS NOT NULL
