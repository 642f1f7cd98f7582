SELECT estabelecimento,
    replace(printf('%.1f%%', if(total = 0, 0, ambulatorial / total * 100)), '-0.0', '0.0') AS ambulatorial_text,
    replace(printf('%.1f%%', if(total = 0, 0, emergencia / total * 100)), '-0.0', '0.0') AS emergencia_text
FROM (
    SELECT estabelecimento, sum(quantidade) AS total,
        coalesce(sum(quantidade) FILTER (categoria = 'Ambulatorial'), 0)::BIGINT AS ambulatorial,
        coalesce(sum(quantidade) FILTER (categoria = 'Emergencia'), 0)::BIGINT AS emergencia
    FROM view_rows GROUP BY ALL
)
