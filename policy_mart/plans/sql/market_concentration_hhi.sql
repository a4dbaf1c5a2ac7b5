WITH t AS (
  SELECT STATE_ABBR, STAT_PROFILE_DATE_YEAR, AGENCY_ID, sum(WRTN_PREM_AMT) AS written
  FROM agency_figures WHERE STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2, 3
), p AS (SELECT * FROM t WHERE written > 0),
s AS (SELECT *, CAST(written AS DOUBLE) / sum(CAST(written AS DOUBLE)) OVER (PARTITION BY STATE_ABBR, STAT_PROFILE_DATE_YEAR) AS share FROM p)
SELECT STATE_ABBR, STAT_PROFILE_DATE_YEAR, count(*) AS n_agencies, sum(share * share) AS hhi FROM s GROUP BY 1, 2
