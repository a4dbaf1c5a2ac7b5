WITH r AS (SELECT * FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL),
y AS (SELECT PROD_ABBR, STAT_PROFILE_DATE_YEAR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS w FROM r GROUP BY 1, 2),
p AS (SELECT PROD_ABBR, STAT_PROFILE_DATE_YEAR AS peak_year, w AS peak_written FROM (
  SELECT *, row_number() OVER (PARTITION BY PROD_ABBR ORDER BY w DESC, STAT_PROFILE_DATE_YEAR) AS k FROM y) WHERE k = 1),
s AS (SELECT PROD_ABBR, min(STAT_PROFILE_DATE_YEAR) AS first_year, max(STAT_PROFILE_DATE_YEAR) AS last_year, count(DISTINCT AGENCY_ID) AS n_agencies FROM r GROUP BY 1)
SELECT s.PROD_ABBR, s.first_year, s.last_year, s.n_agencies, p.peak_year, p.peak_written FROM s JOIN p USING (PROD_ABBR)
