WITH facilities AS (
    SELECT cnes_codigo, min(estabelecimento_id) AS estabelecimento_id FROM dim_estabelecimento GROUP BY ALL
    UNION ALL
    SELECT cnes_codigo, row_number() OVER (ORDER BY min(source_no))
        + (SELECT coalesce(max(estabelecimento_id), 0) FROM dim_estabelecimento)
    FROM sound_rows ANTI JOIN dim_estabelecimento USING (cnes_codigo) GROUP BY cnes_codigo
),
procedures AS (
    SELECT cod_procedimento, min(procedimento_id) AS procedimento_id FROM dim_procedimento GROUP BY ALL
    UNION ALL
    SELECT cod_procedimento, row_number() OVER (ORDER BY min(source_no))
        + (SELECT coalesce(max(procedimento_id), 0) FROM dim_procedimento)
    FROM sound_rows ANTI JOIN dim_procedimento USING (cod_procedimento) GROUP BY cod_procedimento
),
care_types AS (
    SELECT cod_carater_atendimento, min(carater_id) AS carater_id FROM dim_carater_atendimento GROUP BY ALL
    UNION ALL
    SELECT cod_carater_atendimento, row_number() OVER (ORDER BY cod_carater_atendimento)
        + (SELECT coalesce(max(carater_id), 0) FROM dim_carater_atendimento)
    FROM standard_care_types ANTI JOIN dim_carater_atendimento USING (cod_carater_atendimento)
)
SELECT source_no + (SELECT coalesce(max(atendimento_id), 0) FROM fato_atendimento) AS atendimento_id,
    competencia, estabelecimento_id, procedimento_id, carater_id, complexidade, cod_forma_organizacao,
    quantidade, arquivo_id, linha
FROM sound_rows
JOIN facilities USING (cnes_codigo)
JOIN procedures USING (cod_procedimento)
JOIN care_types USING (cod_carater_atendimento)
