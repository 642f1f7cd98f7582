WITH ranked AS (
    SELECT consulta_id,
        (row_number() OVER (PARTITION BY consulta_id ORDER BY sum(quantidade) DESC, estabelecimento))::INT AS rank_no,
        estabelecimento, sum(quantidade)::BIGINT AS total
    FROM matched_rows
    GROUP BY consulta_id, estabelecimento
)
SELECT *, (row_number() OVER (PARTITION BY consulta_id ORDER BY total, estabelecimento))::INT AS chart_ordinal
FROM ranked
WHERE rank_no <= 10
