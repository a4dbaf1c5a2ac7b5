WITH q AS (SELECT request_id, agency_id, year FROM report_requests WHERE endpoint = 'profitability' AND agency_id IS NOT NULL AND year IS NOT NULL),
t AS (SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR, PROD_ABBR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
      FROM agency_figures WHERE PROD_ABBR IS NOT NULL GROUP BY 1, 2, 3)
SELECT q.request_id, t.PROD_ABBR, t.WRTN_PREM_AMT,
  CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY t.WRTN_PREM_AMT DESC, t.PROD_ABBR) AS INTEGER) AS position
FROM q JOIN t ON t.AGENCY_ID = q.agency_id AND t.STAT_PROFILE_DATE_YEAR = q.year
