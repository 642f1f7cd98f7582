SELECT rule_name, count(linha) AS violations, min(arquivo_id) AS first_arquivo_id,
    first(linha ORDER BY arquivo_id, linha) AS first_linha
FROM (
    SELECT unnest(['month_format', 'quantity_format', 'month_null', 'quantity_range', 'care_type',
        'fact_text', 'name', 'procedure']) AS rule_name
)
LEFT JOIN offences USING (rule_name)
GROUP BY ALL
