SELECT * FROM stg_ofw_remittances WHERE frequency = 'ANNUAL' AND country_destination = 'ALL'
