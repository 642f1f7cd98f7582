WITH by_name AS (
    SELECT consulta_id, estabelecimento, sum(quantidade)::BIGINT AS amount,
        sum(if(categoria = 'Ambulatorial', quantidade, 0)) AS outpatient,
        sum(if(categoria = 'Emergencia', quantidade, 0)) AS emergency
    FROM matched_rows GROUP BY ALL
)
SELECT consulta_id, coalesce(sum(amount), 0)::BIGINT AS total, coalesce(sum(outpatient), 0)::BIGINT AS ambulatorial,
    coalesce(sum(emergency), 0)::BIGINT AS emergencia,
    first(estabelecimento ORDER BY amount DESC, estabelecimento) AS top_estabelecimento, max(amount) AS top_total
FROM filtro_painel LEFT JOIN by_name USING (consulta_id)
GROUP BY ALL
