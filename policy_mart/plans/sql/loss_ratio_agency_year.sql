WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR,
    CAST(coalesce(sum(CASE WHEN PRD_INCRD_LOSSES_AMT IS NOT NULL THEN PRD_ERND_PREM_AMT END), 0) AS DECIMAL(19,2)) AS earned,
    CAST(coalesce(sum(CASE WHEN PRD_ERND_PREM_AMT IS NOT NULL THEN PRD_INCRD_LOSSES_AMT END), 0) AS DECIMAL(19,2)) AS losses
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN earned > 0 THEN CAST(losses AS DOUBLE) / CAST(earned AS DOUBLE) END AS loss_ratio FROM t
