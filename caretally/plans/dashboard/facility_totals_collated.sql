SELECT min(estabelecimento) AS estabelecimento, count(DISTINCT estabelecimento) AS spellings,
    sum(quantidade)::BIGINT AS total
FROM view_rows
GROUP BY lower(rtrim(nome, ' '))
