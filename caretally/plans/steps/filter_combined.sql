SELECT consulta_id, coalesce(sum(quantidade), 0)::BIGINT AS total
FROM filtro_painel LEFT JOIN matched_rows USING (consulta_id)
GROUP BY ALL
