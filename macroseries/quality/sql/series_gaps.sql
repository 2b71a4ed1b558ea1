WITH periods AS (
    SELECT DISTINCT area_id, source, series_code, frequency,
           CASE frequency WHEN 'MONTHLY' THEN 1 WHEN 'QUARTERLY' THEN 3 WHEN 'ANNUAL' THEN 12 END
               AS step,
           (year(period_date) * 12 + month(period_date) - 1) // step AS present
    FROM clean_indicators
)
SELECT area_id, source, series_code, frequency,
       make_date((present + 1) * step // 12, (present + 1) * step % 12 + 1, 1) AS gap_start,
       make_date((resumes - 1) * step // 12, (resumes - 1) * step % 12 + 1, 1) AS gap_end,
       (resumes - present - 1)::INT AS missing_periods
FROM (SELECT *, lead(present) OVER (PARTITION BY area_id, source, series_code, frequency
                                    ORDER BY present) AS resumes
      FROM periods)
WHERE resumes > present + 1
