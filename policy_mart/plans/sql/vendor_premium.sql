SELECT VENDOR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
FROM agency_figures WHERE VENDOR IS NOT NULL GROUP BY 1
