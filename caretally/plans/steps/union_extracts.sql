SELECT * FROM extrato_atendimento
UNION ALL
SELECT * EXCLUDE (broken_line) FROM csv_rows WHERE broken_line IS NULL
