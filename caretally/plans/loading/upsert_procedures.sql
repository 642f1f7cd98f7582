WITH unknown AS (
    SELECT * FROM kept_rows ANTI JOIN dim_procedimento USING (cod_procedimento)
    WHERE cod_procedimento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_procedimento ORDER BY arquivo_id, linha) = 1
)
SELECT *, false AS inserted FROM dim_procedimento
UNION ALL
SELECT row_number() OVER (ORDER BY arquivo_id, linha)
    + (SELECT coalesce(max(procedimento_id), 0) FROM dim_procedimento),
    cod_procedimento, procedimento, cod_grupo, grupo, cod_subgrupo, true
FROM unknown
