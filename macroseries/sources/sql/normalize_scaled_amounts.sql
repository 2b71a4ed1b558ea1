SELECT file_id, pos, value_text, remittance_usd FROM sheet_rows
