WITH loads AS (
    SELECT DISTINCT lote_id FROM arquivo_carga SEMI JOIN extrato_atendimento USING (arquivo_id)
),
facts AS (
    SELECT lote_id AS loaded_by, competencia, categoria_atendimento, quantidade,
        first_value(nome) OVER (PARTITION BY cnes_codigo ORDER BY lote_id, source_no) AS facility,
        first_value(grupo) OVER (PARTITION BY cod_procedimento ORDER BY lote_id, source_no) AS specialty
    FROM sound_rows JOIN arquivo_carga USING (arquivo_id)
)
SELECT lote_id, year(competencia)::INT AS ano, month(competencia)::INT AS mes,
    specialty AS especialidade, categoria_atendimento, count(*) AS view_rows,
    count(DISTINCT facility) AS facility_names, sum(quantidade)::BIGINT AS total
FROM loads JOIN facts ON loaded_by <= lote_id
GROUP BY ALL
