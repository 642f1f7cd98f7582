-- Each request with each view row that matches it.
SELECT consulta_id, v.*
FROM filtro_painel
JOIN view_rows v
    ON (coalesce(len(unidades), 0) = 0 OR list_contains(unidades, estabelecimento))
    AND (coalesce(len(especialidades), 0) = 0 OR list_contains(especialidades, especialidade))
