WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written,
         CAST(max(ACTIVE_PRODUCERS) AS INTEGER) AS producers
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN producers <> 0 THEN CAST(written AS DOUBLE) / producers END AS premium_per_producer FROM t
