SELECT arquivo_id, linha, if(kept, cnes_codigo, NULL) AS cnes_codigo, if(kept, nome, NULL) AS nome
FROM assessed_rows
