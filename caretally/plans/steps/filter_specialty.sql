SELECT consulta_id, coalesce(sum(quantidade), 0)::BIGINT AS total
FROM filtro_painel
LEFT JOIN (SELECT especialidade, sum(quantidade) AS quantidade FROM view_rows GROUP BY ALL)
    ON coalesce(len(especialidades), 0) = 0 OR list_contains(especialidades, especialidade)
GROUP BY ALL
