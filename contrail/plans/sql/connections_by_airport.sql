-- Arrivals, departures and the pairs of them that make a connection, by joining them.
WITH typed AS (
{{typed_flights}}
), departures AS (
  SELECT origin AS airport, (flight_date - DATE '1970-01-01') * 1440 + sched_dep_min AS minute FROM typed
), arrivals AS (
  SELECT destination AS airport, (flight_date - DATE '1970-01-01') * 1440 + sched_arr_min
         + CASE WHEN sched_dep_min IS NULL THEN NULL WHEN sched_arr_min < sched_dep_min THEN 1440 ELSE 0 END AS minute FROM typed
), pairs AS (
  SELECT a.airport, count(*) AS n FROM arrivals a JOIN departures d
  ON a.airport = d.airport AND d.minute BETWEEN a.minute + 45 AND a.minute + 240 GROUP BY 1
), ends AS (
  SELECT *, 1 AS arrived FROM arrivals UNION ALL SELECT *, 0 FROM departures
)
SELECT airport, CAST(sum(arrived) AS BIGINT) AS arrivals, CAST(sum(1 - arrived) AS BIGINT) AS departures, coalesce(any_value(n), 0) AS connections
FROM ends LEFT JOIN pairs USING (airport) WHERE airport IS NOT NULL AND minute IS NOT NULL GROUP BY 1
