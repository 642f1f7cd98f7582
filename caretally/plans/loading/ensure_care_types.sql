SELECT *, false AS inserted FROM dim_carater_atendimento
UNION ALL
SELECT row_number() OVER (ORDER BY cod_carater_atendimento)
    + (SELECT coalesce(max(carater_id), 0) FROM dim_carater_atendimento), *, true
FROM standard_care_types ANTI JOIN dim_carater_atendimento USING (cod_carater_atendimento)
