-- Departures per origin and day of a year with the running total.
WITH d AS (
  SELECT coalesce(origin, '') AS origin,
         CASE WHEN regexp_matches(flight_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(flight_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(substr(flight_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM flights WHERE (actual_dep IS NOT NULL AND actual_dep <> '')
), c AS (SELECT origin, day, count(*) AS departures FROM d WHERE year(day) = {{year}} GROUP BY 1, 2)
SELECT origin, day, departures,
       CAST(sum(departures) OVER (PARTITION BY origin ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM c
