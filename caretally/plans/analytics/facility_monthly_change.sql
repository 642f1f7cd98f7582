WITH reported AS (
    SELECT cnes_codigo, date_trunc('month', competencia)::DATE AS month, sum(quantidade)::BIGINT AS amount
    FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id)
    GROUP BY ALL
),
filled AS (
    SELECT cnes_codigo, month AS competencia, coalesce(amount, 0) AS total
    FROM (
        SELECT cnes_codigo, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM reported GROUP BY cnes_codigo
    )
    LEFT JOIN reported USING (cnes_codigo, month)
)
SELECT *, total - lag(total) OVER in_time AS month_change,
    (total - lag(total, 12) OVER in_time) / nullif(lag(total, 12) OVER in_time, 0) * 100 AS year_change_pct,
    (sum(total) OVER (in_time ROWS 11 PRECEDING))::BIGINT AS trailing_12
FROM filled
WINDOW in_time AS (PARTITION BY cnes_codigo ORDER BY competencia)
