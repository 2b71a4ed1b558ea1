SELECT * FROM quality_report WHERE rule = 'accepted_values'
