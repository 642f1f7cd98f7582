SELECT * FROM fato_atendimento WHERE quantidade < 0
