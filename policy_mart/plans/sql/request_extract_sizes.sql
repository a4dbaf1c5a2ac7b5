WITH f AS (
  SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, coalesce(sum(WRTN_PREM_AMT), 0) AS w
  FROM agency_figures WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT r.request_id, count(f.AGENCY_ID) AS n_rows, CAST(coalesce(sum(f.w), 0) AS DECIMAL(19,2)) AS written
FROM report_requests r LEFT JOIN f
  ON (r.agency_id IS NULL OR f.AGENCY_ID = r.agency_id) AND (r.state IS NULL OR f.STATE_ABBR = r.state) AND (r.product IS NULL OR f.PROD_ABBR = r.product)
WHERE r.endpoint = 'accounts-receivable'
GROUP BY 1
