SELECT DISTINCT estabelecimento FROM view_rows
