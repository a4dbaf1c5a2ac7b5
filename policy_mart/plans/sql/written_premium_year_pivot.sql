SELECT AGENCY_ID,
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2005 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2005",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2006 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2006",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2007 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2007",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2008 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2008",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2009 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2009",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2010 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2010",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2011 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2011",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2012 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2012",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2013 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2013",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2014 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2014",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2015 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2015",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2016 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2016",
  CAST(coalesce(sum(CASE WHEN STAT_PROFILE_DATE_YEAR = 2017 THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS "2017",
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(29,2)) AS total
FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1
