WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR,
    coalesce(sum(CASE WHEN PRD_INCRD_LOSSES_AMT IS NOT NULL THEN PRD_ERND_PREM_AMT END), 0) AS earned,
    coalesce(sum(CASE WHEN PRD_ERND_PREM_AMT IS NOT NULL THEN PRD_INCRD_LOSSES_AMT END), 0) AS losses
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT c.AGENCY_ID, c.STAT_PROFILE_DATE_YEAR, CAST(count(*) AS INTEGER) AS years_present,
  CAST(sum(w.earned) AS DECIMAL(29,2)) AS earned_3yr, CAST(sum(w.losses) AS DECIMAL(29,2)) AS losses_3yr,
  CASE WHEN sum(w.earned) > 0 THEN CAST(sum(w.losses) AS DOUBLE) / CAST(sum(w.earned) AS DOUBLE) END AS loss_ratio_3yr
FROM t c JOIN t w ON w.AGENCY_ID = c.AGENCY_ID AND w.STAT_PROFILE_DATE_YEAR BETWEEN c.STAT_PROFILE_DATE_YEAR - 2 AND c.STAT_PROFILE_DATE_YEAR
GROUP BY 1, 2
