WITH t AS (
  SELECT STATE_ABBR, STAT_PROFILE_DATE_YEAR, AGENCY_ID, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written
  FROM agency_figures WHERE STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(rank() OVER (PARTITION BY STATE_ABBR, STAT_PROFILE_DATE_YEAR ORDER BY written DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY STATE_ABBR, STAT_PROFILE_DATE_YEAR) AS n_agencies
FROM t
