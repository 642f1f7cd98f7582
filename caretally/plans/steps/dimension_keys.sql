SELECT row_number() OVER (ORDER BY arquivo_id, linha)
    + (SELECT coalesce(max(estabelecimento_id), 0) FROM dim_estabelecimento) AS estabelecimento_id,
    cnes_codigo, nome
FROM (
    SELECT * FROM kept_rows ANTI JOIN dim_estabelecimento USING (cnes_codigo)
    QUALIFY row_number() OVER (PARTITION BY cnes_codigo ORDER BY arquivo_id, linha) = 1
)
