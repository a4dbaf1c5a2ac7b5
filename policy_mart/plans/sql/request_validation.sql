WITH k AS (SELECT DISTINCT AGENCY_ID FROM agency_figures)
SELECT request_id, 'bad_format' AS problem FROM report_requests WHERE format IS NOT NULL AND lower(trim(format)) NOT IN ('json', 'csv', 'stdout')
UNION ALL SELECT request_id, 'missing_agency' FROM report_requests WHERE endpoint IN ('cashflows', 'profitability') AND agency_id IS NULL
UNION ALL SELECT request_id, 'missing_year' FROM report_requests WHERE endpoint = 'profitability' AND year IS NULL
UNION ALL SELECT request_id, 'unknown_agency' FROM report_requests WHERE agency_id IS NOT NULL AND agency_id NOT IN (SELECT AGENCY_ID FROM k)
UNION ALL SELECT request_id, 'unknown_endpoint' FROM report_requests WHERE endpoint NOT IN ('agencies', 'products', 'accounts-receivable', 'cashflows', 'profitability')
