WITH nodes AS (
    SELECT year(competencia)::INT AS ano, depth, [cod_grupo, cod_subgrupo, cod_procedimento][1:depth] AS path,
        count(*) AS facts, sum(quantidade)::BIGINT AS total
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM fato_atendimento JOIN dim_procedimento USING (procedimento_id))
    GROUP BY ALL
)
SELECT node.ano, node.depth, node.path[1] AS cod_grupo, node.path[2] AS cod_subgrupo,
    node.path[3] AS cod_procedimento, node.facts, node.total, node.total / nullif(parent.total, 0) AS parent_share
FROM nodes node
LEFT JOIN nodes parent ON parent.ano = node.ano AND parent.depth = node.depth - 1
    AND parent.path IS NOT DISTINCT FROM node.path[1:node.depth - 1]
