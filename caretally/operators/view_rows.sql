-- Each fact whose three ids match a member, with all columns of the four tables.
SELECT *, nome AS estabelecimento, grupo AS especialidade, categoria AS categoria_atendimento
FROM fato_atendimento
JOIN dim_estabelecimento USING (estabelecimento_id)
JOIN dim_procedimento USING (procedimento_id)
JOIN dim_carater_atendimento USING (carater_id)
