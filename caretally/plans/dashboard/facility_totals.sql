WITH totals AS (
    SELECT estabelecimento, sum(quantidade)::BIGINT AS total,
        sum(if(categoria = 'Ambulatorial', quantidade, 0))::BIGINT AS ambulatorial,
        sum(if(categoria = 'Emergencia', quantidade, 0))::BIGINT AS emergencia
    FROM view_rows GROUP BY ALL
)
SELECT *, if(total = 0, 0, ambulatorial / total * 100) AS taxa_ambulatorial,
    if(total = 0, 0, emergencia / total * 100) AS taxa_emergencia,
    row_number() OVER (ORDER BY total DESC, estabelecimento) AS rank_no
FROM totals
