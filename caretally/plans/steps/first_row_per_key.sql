SELECT cnes_codigo, arquivo_id, linha, nome
FROM kept_rows
QUALIFY row_number() OVER (PARTITION BY cnes_codigo ORDER BY arquivo_id, linha) = 1
