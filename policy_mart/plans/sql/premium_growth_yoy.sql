WITH t AS (
  SELECT AGENCY_ID, PROD_ABBR, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written
  FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.AGENCY_ID, c.PROD_ABBR, c.STAT_PROFILE_DATE_YEAR, c.written, p.written AS prev_written,
       CASE WHEN p.written > 0 THEN CAST(c.written AS DOUBLE) / CAST(p.written AS DOUBLE) - 1 END AS growth
FROM t c LEFT JOIN t p ON p.AGENCY_ID = c.AGENCY_ID AND p.PROD_ABBR = c.PROD_ABBR AND p.STAT_PROFILE_DATE_YEAR = c.STAT_PROFILE_DATE_YEAR - 1
