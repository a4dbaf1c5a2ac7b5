SELECT delivery_id, max(delivered_at) AS delivered_at, count(*) AS n_rows,
  count(CASE WHEN STAT_PROFILE_DATE_YEAR < year(delivered_at AT TIME ZONE 'UTC') - 1 THEN 1 END) AS n_late,
  min(STAT_PROFILE_DATE_YEAR) AS min_year, max(STAT_PROFILE_DATE_YEAR) AS max_year
FROM agency_figures GROUP BY 1
