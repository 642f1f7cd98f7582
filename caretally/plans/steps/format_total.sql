SELECT *, replace(format('{:,}', total), ',', '.') AS total_text
FROM (SELECT estabelecimento, sum(quantidade)::BIGINT AS total FROM view_rows GROUP BY ALL)
