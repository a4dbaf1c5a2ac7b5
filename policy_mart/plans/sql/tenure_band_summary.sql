WITH r AS (
  SELECT *, CASE WHEN STAT_PROFILE_DATE_YEAR - AGENCY_APPOINTMENT_YEAR < 0 THEN 'negative'
                 WHEN STAT_PROFILE_DATE_YEAR - AGENCY_APPOINTMENT_YEAR < 5 THEN '0-4'
                 WHEN STAT_PROFILE_DATE_YEAR - AGENCY_APPOINTMENT_YEAR < 10 THEN '5-9'
                 WHEN STAT_PROFILE_DATE_YEAR - AGENCY_APPOINTMENT_YEAR < 20 THEN '10-19' ELSE '20+' END AS band
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL AND AGENCY_APPOINTMENT_YEAR IS NOT NULL
)
SELECT band, STAT_PROFILE_DATE_YEAR, count(DISTINCT AGENCY_ID) AS n_agencies,
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written,
  CASE WHEN sum(CASE WHEN PRD_INCRD_LOSSES_AMT IS NOT NULL THEN PRD_ERND_PREM_AMT END) > 0
       THEN CAST(sum(CASE WHEN PRD_ERND_PREM_AMT IS NOT NULL THEN PRD_INCRD_LOSSES_AMT END) AS DOUBLE)
          / CAST(sum(CASE WHEN PRD_INCRD_LOSSES_AMT IS NOT NULL THEN PRD_ERND_PREM_AMT END) AS DOUBLE) END AS loss_ratio
FROM r GROUP BY 1, 2
