-- The published average delay per year and carrier next to the one after all deliveries.
WITH merged AS (
{{upsert_flight_corrections}}
), rows AS (
  SELECT true AS published, * FROM (SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number,
         sched_dep, sched_arr, actual_dep, actual_arr, distance FROM flights)
  UNION ALL SELECT false, * FROM merged
), timed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year,
         list_transform([sched_dep, actual_dep, sched_arr, actual_arr], lambda c: coalesce(60 * TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+):([+-]?[0-9]+):[^:]+:*$', 1) AS INTEGER)
                        + TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+):([+-]?[0-9]+):[^:]+:*$', 2) AS INTEGER), 0)) AS m
  FROM rows
), kept AS (
  SELECT year, coalesce(carrier_code, '') AS carrier_code, published,
         greatest(m[2] - m[1], 0) + greatest(m[4] - m[3], 0) AS delay
  FROM timed WHERE year IS NOT NULL AND sched_dep <> ''
)
SELECT year, carrier_code,
       count(*) FILTER (published) AS published_flights,
       CAST(sum(delay) FILTER (published) // count(*) FILTER (published) AS BIGINT) AS published_avg_delay,
       count(*) FILTER (NOT published) AS restated_flights,
       CAST(sum(delay) FILTER (NOT published) // count(*) FILTER (NOT published) AS BIGINT) AS restated_avg_delay
FROM kept GROUP BY 1, 2
