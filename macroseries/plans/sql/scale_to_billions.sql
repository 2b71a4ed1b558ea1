SELECT id, remittance_usd, remittance_usd_bn FROM stg_ofw_remittances
