SELECT arquivo_id, linha, clean_quantidade AS quantidade FROM assessed_rows
