SELECT cnes_codigo FROM kept_rows EXCEPT SELECT cnes_codigo FROM dim_estabelecimento
