SELECT arquivo_id, linha, competencia FROM assessed_rows
