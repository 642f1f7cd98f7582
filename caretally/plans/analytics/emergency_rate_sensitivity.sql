SELECT competencia, especialidade, total, emergencia, uninformed,
    if(total = 0, 0, emergencia / total * 100) AS dashboard_rate,
    if(total = uninformed, 0, informed_emergencies / (total - uninformed) * 100) AS informed_rate
FROM (
    SELECT competencia, especialidade, sum(quantidade)::BIGINT AS total,
        sum(if(categoria = 'Emergencia', quantidade, 0))::BIGINT AS emergencia,
        sum(if(cod_carater_atendimento = '99', quantidade, 0))::BIGINT AS uninformed,
        sum(if(categoria = 'Emergencia' AND cod_carater_atendimento <> '99', quantidade, 0)) AS informed_emergencies
    FROM view_rows GROUP BY ALL
)
