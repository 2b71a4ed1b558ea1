WITH RECURSIVE filled AS (
    SELECT area_id, month_start, cpi_index::DOUBLE AS cpi_index, 0 AS chain_length
    FROM prices_by_month
    WHERE cpi_index IS NOT NULL
    UNION ALL
    SELECT p.area_id, p.month_start, f.cpi_index * (1 + p.inflation_pct / 100), f.chain_length + 1
    FROM filled f
    JOIN prices_by_month p
      ON p.area_id = f.area_id AND p.month_start = f.month_start + INTERVAL 12 MONTH
    WHERE p.cpi_index IS NULL
)
SELECT * FROM filled
