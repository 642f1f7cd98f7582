SELECT coalesce(sum(quantidade), 0)::BIGINT AS total,
    coalesce(sum(quantidade) FILTER (categoria = 'Ambulatorial'), 0)::BIGINT AS ambulatorial,
    coalesce(sum(quantidade) FILTER (categoria = 'Emergencia'), 0)::BIGINT AS emergencia,
    if(total = 0, 0, ambulatorial / total * 100) AS taxa_ambulatorial,
    if(total = 0, 0, emergencia / total * 100) AS taxa_emergencia
FROM view_rows
