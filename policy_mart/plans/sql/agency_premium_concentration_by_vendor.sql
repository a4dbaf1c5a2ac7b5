WITH a AS (SELECT lower(trim(VENDOR)) AS VENDOR, AGENCY_ID, sum(WRTN_PREM_AMT) AS w
           FROM agency_figures WHERE trim(VENDOR) <> '' GROUP BY ALL HAVING sum(WRTN_PREM_AMT) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY VENDOR ORDER BY w DESC, AGENCY_ID) AS r FROM a)
SELECT VENDOR, count(*) AS n_agencies, CAST(sum(w) AS DECIMAL(19,2)) AS written,
       max(AGENCY_ID) FILTER (r = 1) AS largest_agency_id,
       CAST(max(w) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS largest_share,
       CAST(sum(w) FILTER (r <= 5) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS top_share
FROM r GROUP BY VENDOR
