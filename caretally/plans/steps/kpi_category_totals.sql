SELECT coalesce(sum(quantidade) FILTER (categoria = 'Ambulatorial'), 0)::BIGINT AS ambulatorial,
    coalesce(sum(quantidade) FILTER (categoria = 'Emergencia'), 0)::BIGINT AS emergencia
FROM view_rows
