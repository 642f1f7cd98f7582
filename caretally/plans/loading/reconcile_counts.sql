SELECT arquivo_id, nome_arquivo, count(*) AS raw_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND NOT sound) AS rejected_rows,
    count(*) FILTER (sound) AS stored_rows,
    coalesce(sum(clean_quantidade) FILTER (sound), 0)::BIGINT AS stored_total,
    bool_and(sound) AS complete
FROM assessed_rows LEFT JOIN arquivo_carga USING (arquivo_id)
GROUP BY ALL
