SELECT consulta_id, strftime(consultado_em, '%d/%m/%Y %H:%M:%S') AS consultado_text
FROM filtro_painel
