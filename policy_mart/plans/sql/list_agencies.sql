WITH numbered AS (SELECT *, row_number() OVER () - 1 AS pos FROM agency_figures)
SELECT CAST(min(pos) AS BIGINT) AS "index", AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS,
       AGENCY_APPOINTMENT_YEAR, VENDOR_IND
FROM numbered
GROUP BY AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS, AGENCY_APPOINTMENT_YEAR, VENDOR_IND
