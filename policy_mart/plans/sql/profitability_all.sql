WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR, PROD_ABBR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
  FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY AGENCY_ID, STAT_PROFILE_DATE_YEAR ORDER BY WRTN_PREM_AMT DESC, PROD_ABBR) AS INTEGER) AS position
FROM t
