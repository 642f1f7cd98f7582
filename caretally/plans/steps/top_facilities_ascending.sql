SELECT *, (row_number() OVER (ORDER BY total, estabelecimento))::INT AS chart_ordinal
FROM (
    SELECT estabelecimento, sum(quantidade)::BIGINT AS total
    FROM view_rows GROUP BY ALL ORDER BY total DESC, estabelecimento LIMIT 10
)
ORDER BY total, estabelecimento
