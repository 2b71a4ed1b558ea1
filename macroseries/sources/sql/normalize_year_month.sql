SELECT file_id, pos, year_text, month_text, period_date FROM sheet_rows
