SELECT *, (sum(total) OVER same_name)::BIGINT AS name_total, count(*) OVER same_name AS codes
FROM (SELECT estabelecimento, cnes_codigo, sum(quantidade)::BIGINT AS total FROM view_rows GROUP BY ALL)
WINDOW same_name AS (PARTITION BY estabelecimento)
QUALIFY codes > 1
