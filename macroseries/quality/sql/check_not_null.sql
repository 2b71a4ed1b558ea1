SELECT * FROM quality_report WHERE rule = 'not_null'
