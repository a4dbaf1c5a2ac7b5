WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR,
    CAST(coalesce(sum(CASE WHEN WRTN_PREM_AMT IS NOT NULL THEN NB_WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS new_business,
    CAST(coalesce(sum(CASE WHEN NB_WRTN_PREM_AMT IS NOT NULL THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS written
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN written > 0 THEN CAST(new_business AS DOUBLE) / CAST(written AS DOUBLE) END AS nb_share FROM t
