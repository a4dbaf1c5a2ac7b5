SELECT 'null_product' AS rule, count(*) FILTER (WHERE PROD_ABBR IS NULL) AS n_rows FROM agency_figures
UNION ALL SELECT 'null_state', count(*) FILTER (WHERE STATE_ABBR IS NULL) FROM agency_figures
UNION ALL SELECT 'null_year', count(*) FILTER (WHERE STAT_PROFILE_DATE_YEAR IS NULL) FROM agency_figures
UNION ALL SELECT 'bad_state', count(*) FILTER (WHERE STATE_ABBR IS NOT NULL AND NOT regexp_full_match(STATE_ABBR, '[A-Z]{2}')) FROM agency_figures
UNION ALL SELECT 'null_written', count(*) FILTER (WHERE WRTN_PREM_AMT IS NULL) FROM agency_figures
UNION ALL SELECT 'null_earned', count(*) FILTER (WHERE PRD_ERND_PREM_AMT IS NULL) FROM agency_figures
UNION ALL SELECT 'null_losses', count(*) FILTER (WHERE PRD_INCRD_LOSSES_AMT IS NULL) FROM agency_figures
UNION ALL SELECT 'negative_written', count(*) FILTER (WHERE WRTN_PREM_AMT < 0) FROM agency_figures
