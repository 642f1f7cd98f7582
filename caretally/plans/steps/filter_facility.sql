SELECT consulta_id, coalesce(sum(quantidade), 0)::BIGINT AS total
FROM filtro_painel
LEFT JOIN (SELECT estabelecimento, sum(quantidade) AS quantidade FROM view_rows GROUP BY ALL)
    ON coalesce(len(unidades), 0) = 0 OR list_contains(unidades, estabelecimento)
GROUP BY ALL
