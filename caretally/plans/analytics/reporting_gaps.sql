WITH reported AS (
    SELECT DISTINCT cnes_codigo, date_trunc('month', competencia)::DATE AS month
    FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id)
),
horizon AS (SELECT date_trunc('month', max(competencia))::DATE AS month FROM fato_atendimento),
expected AS (
    SELECT cnes_codigo,
        unnest(generate_series(min(month), (SELECT month FROM horizon), INTERVAL 1 MONTH))::DATE AS month
    FROM reported GROUP BY cnes_codigo
),
silent AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY cnes_codigo ORDER BY month) AS run
    FROM expected ANTI JOIN reported USING (cnes_codigo, month)
)
SELECT cnes_codigo, min(month) AS gap_start, max(month) AS gap_end, count(*)::INT AS gap_months,
    max(month) = (SELECT month FROM horizon) AS ongoing
FROM silent
GROUP BY cnes_codigo, run
