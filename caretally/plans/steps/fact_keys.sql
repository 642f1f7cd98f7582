SELECT arquivo_id, linha, source_no AS atendimento_id FROM sound_rows
