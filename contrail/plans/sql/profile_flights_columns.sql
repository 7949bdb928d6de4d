-- Per-column profile of flights.
SELECT 'flight_id' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) AS nulls,
       0 AS empties, count(DISTINCT CAST(flight_id AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'carrier_code' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE carrier_code IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE carrier_code = '') AS BIGINT) AS empties, count(DISTINCT CAST(carrier_code AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'flight_number' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE flight_number IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE flight_number = '') AS BIGINT) AS empties, count(DISTINCT CAST(flight_number AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'flight_date' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE flight_date IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE flight_date = '') AS BIGINT) AS empties, count(DISTINCT CAST(flight_date AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'origin' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE origin IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE origin = '') AS BIGINT) AS empties, count(DISTINCT CAST(origin AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'destination' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE destination IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE destination = '') AS BIGINT) AS empties, count(DISTINCT CAST(destination AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'tail_number' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE tail_number IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE tail_number = '') AS BIGINT) AS empties, count(DISTINCT CAST(tail_number AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'sched_dep' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE sched_dep IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE sched_dep = '') AS BIGINT) AS empties, count(DISTINCT CAST(sched_dep AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'sched_arr' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE sched_arr IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE sched_arr = '') AS BIGINT) AS empties, count(DISTINCT CAST(sched_arr AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'actual_dep' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE actual_dep IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE actual_dep = '') AS BIGINT) AS empties, count(DISTINCT CAST(actual_dep AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'actual_arr' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE actual_arr IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE actual_arr = '') AS BIGINT) AS empties, count(DISTINCT CAST(actual_arr AS VARCHAR)) AS distinct_values FROM flights
UNION ALL
SELECT 'distance' AS "column", count(*) AS rows, CAST(count(*) FILTER (WHERE distance IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE distance = '') AS BIGINT) AS empties, count(DISTINCT CAST(distance AS VARCHAR)) AS distinct_values FROM flights
