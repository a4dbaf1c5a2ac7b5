WITH p AS (SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR AS y, CAST(sum(POLY_INFORCE_QTY) AS BIGINT) AS policies
           FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2),
c AS (SELECT AGENCY_ID, year(accident_date) AS y, claim_id FROM claims WHERE AGENCY_ID IS NOT NULL AND accident_date IS NOT NULL),
b AS (SELECT claim_id, sum(coalesce(PAID_AMT, 0) + coalesce(RESERVE_CHG_AMT, 0)) AS booked FROM claim_movements GROUP BY 1),
s AS (SELECT AGENCY_ID, y, count(*) AS n, coalesce(sum(booked), 0) AS booked FROM c LEFT JOIN b USING (claim_id) GROUP BY 1, 2)
SELECT p.AGENCY_ID, CAST(p.y AS INTEGER) AS accident_year, policies, coalesce(n, 0) AS n_claims,
       CAST(coalesce(booked, 0) AS DECIMAL(19,2)) AS incurred, coalesce(n, 0) / policies AS frequency, CAST(booked AS DOUBLE) / n AS severity
FROM p LEFT JOIN s ON p.AGENCY_ID = s.AGENCY_ID AND p.y = s.y WHERE policies > 0
