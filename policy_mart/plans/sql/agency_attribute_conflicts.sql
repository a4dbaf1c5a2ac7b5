WITH d AS (SELECT DISTINCT AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS, AGENCY_APPOINTMENT_YEAR, VENDOR_IND FROM agency_figures)
SELECT AGENCY_ID, count(*) AS n_tuples,
  count(DISTINCT PRIMARY_AGENCY_ID) + max(CASE WHEN PRIMARY_AGENCY_ID IS NULL THEN 1 ELSE 0 END) AS n_primary,
  count(DISTINCT VENDOR) + max(CASE WHEN VENDOR IS NULL THEN 1 ELSE 0 END) AS n_vendor,
  count(DISTINCT AGENCY_APPOINTMENT_YEAR) + max(CASE WHEN AGENCY_APPOINTMENT_YEAR IS NULL THEN 1 ELSE 0 END) AS n_appointment_year
FROM d GROUP BY 1 HAVING count(*) >= 2
