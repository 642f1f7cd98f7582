WITH figures AS (
    SELECT consulta_id, sum(quantidade) AS grand,
        sum(if(categoria = 'Ambulatorial', quantidade, 0)) AS outpatient,
        sum(if(categoria = 'Emergencia', quantidade, 0)) AS emergency,
        count(DISTINCT (competencia, categoria)) AS points
    FROM matched_rows GROUP BY ALL
),
rankings AS (
    SELECT consulta_id, list(estabelecimento ORDER BY amount DESC, estabelecimento)[1:10] AS busiest
    FROM (SELECT consulta_id, estabelecimento, sum(quantidade) AS amount FROM matched_rows GROUP BY ALL)
    GROUP BY ALL
)
SELECT consulta_id, coalesce(grand, 0)::BIGINT AS total,
    if(total = 0, 0, outpatient / total * 100) AS taxa_ambulatorial,
    if(total = 0, 0, emergency / total * 100) AS taxa_emergencia,
    replace(format('{:,}', total), ',', '.') AS total_text,
    replace(printf('%.1f%%', taxa_ambulatorial), '-0.0', '0.0') AS ambulatorial_text,
    replace(printf('%.1f%%', taxa_emergencia), '-0.0', '0.0') AS emergencia_text,
    coalesce(points, 0) AS series_points, coalesce(busiest, []) AS top_names,
    strftime(consultado_em, '%d/%m/%Y %H:%M:%S') AS consultado_text
FROM filtro_painel LEFT JOIN figures USING (consulta_id) LEFT JOIN rankings USING (consulta_id)
