SELECT arquivo_id, linha, cod_carater_atendimento, min(carater_id) AS carater_id
FROM kept_rows LEFT JOIN dim_carater_atendimento USING (cod_carater_atendimento)
GROUP BY ALL
