WITH demand AS (
    SELECT atendimento_id, count(DISTINCT consulta_id) AS requests
    FROM matched_rows
    WHERE consulta_id IN (SELECT consulta_id FROM filtro_painel WHERE len(unidades) > 0)
    GROUP BY ALL
)
SELECT atendimento_id, competencia, estabelecimento, especialidade, categoria_atendimento, quantidade, requests
FROM view_rows JOIN demand USING (atendimento_id)
