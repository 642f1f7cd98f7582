SELECT arquivo_id, linha, categoria AS categoria_atendimento
FROM assessed_rows LEFT JOIN standard_care_types c ON c.cod_carater_atendimento = clean_care_code
