SELECT * EXCLUDE (base_total), ratio(100 * value * base_months, base_total, 4) AS rebased_index
FROM (
    SELECT *, count(*) FILTER (year(month_start) = 2023) OVER w::INT AS base_months,
           sum(value) FILTER (year(month_start) = 2023) OVER w AS base_total
    FROM values_by_month
    WHERE starts_with(series_code, 'CPI_') AND series_code != 'CPI_YOY_CHANGE'
    WINDOW w AS (PARTITION BY area_id, source, series_code))
