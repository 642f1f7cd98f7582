WITH followed AS (
    SELECT arquivo_id, linha, source_no,
        unnest(['nome', 'procedimento', 'cod_grupo', 'grupo', 'cod_subgrupo']) AS attribute,
        unnest([cnes_codigo, cod_procedimento, cod_procedimento, cod_procedimento, cod_procedimento]) AS member_code,
        unnest([nome, procedimento, cod_grupo, grupo, cod_subgrupo]) AS other_value
    FROM sound_rows
)
SELECT attribute, member_code, other_value, kept_value, count(*) AS row_count,
    arg_min(arquivo_id, source_no) AS first_arquivo_id, arg_min(linha, source_no) AS first_linha
FROM (
    SELECT *, first_value(other_value) OVER (PARTITION BY attribute, member_code ORDER BY source_no) AS kept_value
    FROM followed
)
WHERE other_value <> kept_value
GROUP BY ALL
