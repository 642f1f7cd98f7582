SELECT *, row_count / sum(row_count) OVER (PARTITION BY arquivo_id) AS row_share
FROM (
    SELECT arquivo_id, nome_arquivo, datediff('month', competencia, mes_arquivo)::INT AS lag_months,
        count(*) AS row_count, sum(quantidade)::BIGINT AS total
    FROM sound_rows JOIN arquivo_carga USING (arquivo_id)
    GROUP BY ALL
)
