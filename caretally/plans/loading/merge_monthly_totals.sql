WITH target AS (
    SELECT competencia, cnes_codigo, categoria_atendimento, sum(quantidade)::BIGINT AS previous_total
    FROM view_rows GROUP BY ALL
),
changes AS (
    SELECT competencia, cnes_codigo, categoria_atendimento, sum(quantidade)::BIGINT AS change
    FROM sound_rows GROUP BY ALL
)
SELECT competencia, cnes_codigo, categoria_atendimento, previous_total, coalesce(change, 0) AS added,
    coalesce(previous_total, 0) + added AS total,
    CASE WHEN previous_total IS NULL THEN 'inserted' WHEN change IS NULL THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM target FULL JOIN changes USING (competencia, cnes_codigo, categoria_atendimento)
