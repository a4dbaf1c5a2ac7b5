WITH r AS (SELECT PROD_LINE, upper(trim(STATE_ABBR)) AS STATE_ABBR, STAT_PROFILE_DATE_YEAR,
                  CAST(sum(PRD_ERND_PREM_AMT) AS DECIMAL(19,2)) AS earned, CAST(sum(PRD_INCRD_LOSSES_AMT) AS DECIMAL(19,2)) AS losses
           FROM agency_figures
           WHERE PROD_LINE IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL AND PRD_ERND_PREM_AMT IS NOT NULL
             AND PRD_INCRD_LOSSES_AMT IS NOT NULL AND regexp_full_match(upper(trim(STATE_ABBR)), '[A-Z]{2}')
           GROUP BY ALL HAVING sum(PRD_ERND_PREM_AMT) > 0),
l AS (SELECT *, CAST(losses AS DOUBLE) / CAST(earned AS DOUBLE) AS loss_ratio FROM r),
q AS (SELECT PROD_LINE, STAT_PROFILE_DATE_YEAR, quantile_cont(loss_ratio, 0.25) AS q1, quantile_cont(loss_ratio, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT PROD_LINE, STATE_ABBR, STAT_PROFILE_DATE_YEAR, earned, losses, loss_ratio, q1, q3
FROM l JOIN q USING (PROD_LINE, STAT_PROFILE_DATE_YEAR)
WHERE loss_ratio < q1 - 1.5 * (q3 - q1) OR loss_ratio > q3 + 1.5 * (q3 - q1)
