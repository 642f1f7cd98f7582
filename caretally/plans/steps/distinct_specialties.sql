SELECT DISTINCT especialidade FROM view_rows
