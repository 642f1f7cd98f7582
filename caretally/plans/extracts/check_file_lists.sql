WITH delivered AS (
    SELECT arquivo_id, count(*) AS lines
    FROM (SELECT arquivo_id FROM extrato_atendimento UNION ALL SELECT arquivo_id FROM linha_csv)
    GROUP BY ALL
),
files AS (
    SELECT arquivo_id, lote_id, nome_arquivo, coalesce(lines, 0) AS delivered_rows,
        CASE WHEN lote_id IS NULL THEN 'unlisted' WHEN lines IS NULL THEN 'missing'
            WHEN lote_id IN (SELECT lote_id FROM arquivo_carga ANTI JOIN delivered USING (arquivo_id))
                THEN 'blocked'
            ELSE 'ready' END AS status
    FROM arquivo_carga FULL JOIN delivered USING (arquivo_id)
)
SELECT *, CASE WHEN status = 'ready'
    THEN (count(*) FILTER (status = 'ready') OVER (ORDER BY lote_id, arquivo_id))::INT END AS load_ordinal
FROM files
