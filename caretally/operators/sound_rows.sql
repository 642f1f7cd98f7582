-- The cleaned extract rows without a defect, with the attributes of their members' first rows.
SELECT * EXCLUDE (sound),
    if(cod_carater_atendimento = '01', 'Ambulatorial', 'Emergencia') AS categoria_atendimento,
    row_number() OVER (ORDER BY arquivo_id, linha) AS source_no,
    first_value(nome) OVER (PARTITION BY cnes_codigo ORDER BY arquivo_id, linha) AS estabelecimento,
    first_value(grupo) OVER (PARTITION BY cod_procedimento ORDER BY arquivo_id, linha) AS especialidade
FROM kept_rows
WHERE sound
