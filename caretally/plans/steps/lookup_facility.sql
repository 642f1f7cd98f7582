SELECT arquivo_id, linha, cnes_codigo, min(estabelecimento_id) AS estabelecimento_id
FROM kept_rows LEFT JOIN dim_estabelecimento USING (cnes_codigo)
GROUP BY ALL
