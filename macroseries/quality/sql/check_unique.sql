SELECT * FROM quality_report WHERE rule = 'unique'
