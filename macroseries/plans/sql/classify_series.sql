SELECT series_code, indicator_type, count(*) AS observations
FROM stg_economic_indicators
GROUP BY ALL
