WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, especialidade ORDER BY total DESC, estabelecimento) AS place
    FROM (
        SELECT date_trunc('month', competencia)::DATE AS month, especialidade, estabelecimento,
            sum(quantidade)::BIGINT AS total
        FROM view_rows GROUP BY ALL
    )
)
SELECT present.month AS competencia, present.especialidade, present.place::INT AS rank_no,
    present.estabelecimento, present.total, earlier.place AS previous_rank
FROM ranked present
LEFT JOIN ranked earlier ON earlier.month = (present.month - INTERVAL 1 MONTH)::DATE
    AND earlier.especialidade IS NOT DISTINCT FROM present.especialidade
    AND earlier.estabelecimento = present.estabelecimento
WHERE present.place <= 10
