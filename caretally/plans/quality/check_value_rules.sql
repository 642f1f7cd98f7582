SELECT 'quantity' AS rule_name, atendimento_id AS row_id, quantidade::VARCHAR AS bad_value, count(*) AS copies
FROM fato_atendimento WHERE quantidade < 0 GROUP BY ALL
UNION ALL
SELECT 'category', carater_id, categoria, count(*)
FROM dim_carater_atendimento WHERE categoria NOT IN ('Ambulatorial', 'Emergencia') GROUP BY ALL
