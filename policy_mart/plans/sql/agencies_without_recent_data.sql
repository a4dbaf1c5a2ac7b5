WITH r AS (SELECT * FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL),
l AS (SELECT AGENCY_ID, max(STAT_PROFILE_DATE_YEAR) AS last_year FROM r GROUP BY 1)
SELECT l.AGENCY_ID, l.last_year, CAST(coalesce(sum(r.WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS last_written, count(DISTINCT r.PROD_ABBR) AS n_products
FROM l JOIN r ON r.AGENCY_ID = l.AGENCY_ID AND r.STAT_PROFILE_DATE_YEAR = l.last_year
WHERE l.last_year < (SELECT max(STAT_PROFILE_DATE_YEAR) FROM r) - 1
GROUP BY 1, 2
