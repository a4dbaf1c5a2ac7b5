SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR,
       CAST(coalesce(sum(POLY_INFORCE_QTY), 0) AS DECIMAL(19,2)) AS POLY_INFORCE_QTY,
       CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS PRD_ERND_PREM_AMT,
       CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
FROM agency_figures
WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR = 'OH' AND STAT_PROFILE_DATE_YEAR IS NOT NULL
GROUP BY 1, 2, 3, 4
