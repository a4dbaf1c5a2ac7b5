SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, endpoint, count(*) AS n_requests,
  count(DISTINCT client) AS n_clients, count(DISTINCT agency_id) AS n_agencies
FROM report_requests GROUP BY 1, 2
