WITH winners AS (
    SELECT * FROM page_points
    WHERE point_year >= 2000 AND value_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, point_year, series_code
                               ORDER BY file_id DESC, pos DESC) = 1
), paired AS (
    SELECT area_id, point_year,
           max(value_text) FILTER (series_code = 'BX.TRF.PWKR.CD.DT') AS amount,
           max(value_text) FILTER (series_code = 'BX.TRF.PWKR.DT.GD.ZS') AS share
    FROM winners
    GROUP BY ALL
)
SELECT area_id, make_date(point_year, 1, 1) AS period_date,
       'WORLD_BANK' AS source, 'ANNUAL' AS frequency,
       number(amount, 20, 2) AS remittance_usd, number(share, 10, 4) AS remittance_pct_gdp,
       'ALL' AS country_destination, 'World Bank WDI — personal remittances received' AS notes
FROM paired
WHERE coalesce(remittance_usd, remittance_pct_gdp) IS NOT NULL
  AND (remittance_usd IS NOT NULL OR NOT is_numeric(amount))
  AND (remittance_pct_gdp IS NOT NULL OR NOT is_numeric(share))
