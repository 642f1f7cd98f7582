WITH facilities AS (
    SELECT estabelecimento_id, cnes_codigo, nome FROM dim_estabelecimento
    UNION ALL
    SELECT row_number() OVER (ORDER BY min(source_no))
        + (SELECT coalesce(max(estabelecimento_id), 0) FROM dim_estabelecimento),
        cnes_codigo, min(estabelecimento)
    FROM sound_rows ANTI JOIN dim_estabelecimento USING (cnes_codigo) GROUP BY cnes_codigo
),
procedures AS (
    SELECT procedimento_id FROM dim_procedimento
    UNION ALL
    SELECT row_number() OVER () + (SELECT coalesce(max(procedimento_id), 0) FROM dim_procedimento)
    FROM sound_rows ANTI JOIN dim_procedimento USING (cod_procedimento) GROUP BY cod_procedimento
),
care_types AS (
    SELECT carater_id, cod_carater_atendimento, categoria FROM dim_carater_atendimento
    UNION ALL
    SELECT row_number() OVER (ORDER BY cod_carater_atendimento)
        + (SELECT coalesce(max(carater_id), 0) FROM dim_carater_atendimento),
        cod_carater_atendimento, categoria
    FROM standard_care_types ANTI JOIN dim_carater_atendimento USING (cod_carater_atendimento)
),
seen AS (
    SELECT competencia, nome, categoria, quantidade
    FROM fato_atendimento
    JOIN facilities USING (estabelecimento_id)
    JOIN procedures USING (procedimento_id)
    JOIN care_types USING (carater_id)
    UNION ALL
    SELECT competencia, stored_name, stored_category, quantidade
    FROM sound_rows
    JOIN (
        SELECT cnes_codigo, arg_min(nome, estabelecimento_id) AS stored_name FROM facilities GROUP BY ALL
    ) USING (cnes_codigo)
    JOIN (
        SELECT cod_carater_atendimento, arg_min(categoria, carater_id) AS stored_category
        FROM care_types GROUP BY ALL
    ) USING (cod_carater_atendimento)
),
busiest AS (
    SELECT nome, sum(quantidade) AS total FROM seen GROUP BY ALL ORDER BY total DESC, nome LIMIT 10
),
figures AS (
    SELECT unnest([1, 2, 3]) AS ordinal, unnest(['Total', 'Ambulatorial', 'Emergencia']) AS label,
        unnest([grand, outpatient, emergency]) AS total, grand
    FROM (
        SELECT coalesce(sum(quantidade), 0) AS grand,
            coalesce(sum(quantidade) FILTER (categoria = 'Ambulatorial'), 0) AS outpatient,
            coalesce(sum(quantidade) FILTER (categoria = 'Emergencia'), 0) AS emergency
        FROM seen
    )
)
SELECT 'series' AS panel, (row_number() OVER (ORDER BY competencia, categoria))::INT AS ordinal,
    competencia, categoria AS label, sum(quantidade)::BIGINT AS total, NULL::DOUBLE AS rate
FROM seen GROUP BY competencia, categoria
UNION ALL
SELECT 'top', (row_number() OVER (ORDER BY total, nome))::INT, NULL, nome, total::BIGINT, NULL
FROM busiest
UNION ALL
SELECT 'kpi', ordinal, NULL, label, total::BIGINT,
    CASE WHEN ordinal > 1 THEN if(grand = 0, 0, total / grand * 100) END
FROM figures
