WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(written) OVER (PARTITION BY AGENCY_ID ORDER BY STAT_PROFILE_DATE_YEAR ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,2)) AS cumulative FROM t
