SELECT VENDOR, STAT_PROFILE_DATE_YEAR, count(DISTINCT AGENCY_ID) AS n_agencies,
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written
FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
