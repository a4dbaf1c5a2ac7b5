WITH t AS (
  SELECT STATE_ABBR, STAT_PROFILE_DATE_YEAR, AGENCY_ID, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written
  FROM agency_figures WHERE STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2, 3
), s AS (
  SELECT *, CAST(sum(written) OVER (PARTITION BY STATE_ABBR, STAT_PROFILE_DATE_YEAR) AS DECIMAL(19,2)) AS state_written FROM t
)
SELECT *, CASE WHEN state_written <> 0 THEN CAST(written AS DOUBLE) / CAST(state_written AS DOUBLE) END AS share FROM s
