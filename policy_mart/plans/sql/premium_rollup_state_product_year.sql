WITH r AS (SELECT * FROM agency_figures WHERE STATE_ABBR IS NOT NULL AND PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL)
SELECT 3 AS level, STATE_ABBR, PROD_ABBR, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written FROM r GROUP BY 2, 3, 4
UNION ALL
SELECT 2, STATE_ABBR, NULL, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) FROM r GROUP BY 2, 4
UNION ALL
SELECT 1, STATE_ABBR, NULL, NULL, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) FROM r GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, NULL, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) FROM r
