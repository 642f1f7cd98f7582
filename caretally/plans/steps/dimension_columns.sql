SELECT DISTINCT cod_procedimento, procedimento, cod_grupo, grupo, cod_subgrupo FROM kept_rows
