WITH files AS (
    SELECT arquivo_id,
        mes_arquivo IS NULL OR arquivo_id = min(arquivo_id) OVER issues AS original,
        mes_arquivo IS NULL OR arquivo_id = max(arquivo_id) OVER issues AS latest
    FROM (SELECT DISTINCT arquivo_id FROM extrato_atendimento) LEFT JOIN arquivo_carga USING (arquivo_id)
    WINDOW issues AS (PARTITION BY mes_arquivo)
)
SELECT cnes_codigo, competencia,
    count(*) FILTER (original) AS facts_before,
    sum(if(original, quantidade, 0))::BIGINT AS total_before,
    count(*) FILTER (NOT latest) AS facts_removed,
    count(*) FILTER (NOT original) AS facts_added,
    count(*) FILTER (latest) AS facts_after,
    sum(if(latest, quantidade, 0))::BIGINT AS total_after
FROM sound_rows JOIN files USING (arquivo_id)
WHERE original OR latest
GROUP BY ALL
