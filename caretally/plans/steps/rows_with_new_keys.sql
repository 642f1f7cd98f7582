SELECT * EXCLUDE (sound) FROM kept_rows ANTI JOIN dim_estabelecimento USING (cnes_codigo)
