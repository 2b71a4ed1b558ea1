SELECT * EXCLUDE (place) FROM numbered_remittance_totals
