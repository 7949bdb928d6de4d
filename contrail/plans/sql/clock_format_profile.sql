-- Clock values per column and shape.
WITH v AS (
  SELECT 'sched_dep' AS col, sched_dep AS v, string_split(rtrim(coalesce(sched_dep, ''), ':'), ':') AS t FROM flights
  UNION ALL SELECT 'sched_arr' AS col, sched_arr AS v, string_split(rtrim(coalesce(sched_arr, ''), ':'), ':') AS t FROM flights
  UNION ALL SELECT 'actual_dep' AS col, actual_dep AS v, string_split(rtrim(coalesce(actual_dep, ''), ':'), ':') AS t FROM flights
  UNION ALL SELECT 'actual_arr' AS col, actual_arr AS v, string_split(rtrim(coalesce(actual_arr, ''), ':'), ':') AS t FROM flights
), s AS (
  SELECT col, CASE WHEN v IS NULL OR v = '' THEN 'empty' WHEN len(t) = 3 THEN 'hms' ELSE 'other' END AS category, t FROM v
)
SELECT col AS "column", category, count(*) AS rows,
       CAST(sum(CASE WHEN category = 'hms' AND CAST(t[1] AS INTEGER) * 60 + CAST(t[2] AS INTEGER) > 1439 THEN 1 ELSE 0 END) AS BIGINT) AS over_24h
FROM s GROUP BY 1, 2
