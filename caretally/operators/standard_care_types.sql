-- The standard care types: code, official label and dashboard category.
SELECT * FROM (VALUES
    ('01', 'Eletivo', 'Ambulatorial'),
    ('02', 'Urgência', 'Emergencia'),
    ('03', 'Acidente no local trabalho ou a serviço da empresa', 'Emergencia'),
    ('04', 'Acidente no trajeto para o trabalho', 'Emergencia'),
    ('05', 'Outros tipo de acidente de trânsito', 'Emergencia'),
    ('06', 'Outros tipos lesões/envenenamentos por agentes químicos/físicos', 'Emergencia'),
    ('99', 'Informação inexistente  (bpa-c)', 'Emergencia')
) AS standard (cod_carater_atendimento, carater_atendimento, categoria)
