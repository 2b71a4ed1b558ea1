SELECT area_id, period_year, remittance_usd_bn, gdp_usd_bn, remit_to_gdp_pct_computed
FROM economic_dashboard
