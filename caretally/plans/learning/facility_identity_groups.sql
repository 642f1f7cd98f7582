WITH RECURSIVE names AS (
    SELECT DISTINCT cnes_codigo,
        regexp_replace(nome, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS nome
    FROM (SELECT cnes_codigo, nome FROM dim_estabelecimento UNION SELECT cnes_codigo, nome FROM kept_rows)
),
links AS (
    SELECT a.cnes_codigo AS one, b.cnes_codigo AS other FROM names a JOIN names b USING (nome) WHERE nome <> ''
),
reachable AS (
    SELECT cnes_codigo, cnes_codigo AS reached FROM names
    UNION
    SELECT cnes_codigo, other FROM reachable JOIN links ON one = reached
)
SELECT cnes_codigo, min(reached) AS group_code, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY ALL
