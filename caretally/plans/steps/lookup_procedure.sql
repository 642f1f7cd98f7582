SELECT arquivo_id, linha, cod_procedimento, min(procedimento_id) AS procedimento_id
FROM kept_rows LEFT JOIN dim_procedimento USING (cod_procedimento)
GROUP BY ALL
