-- Departure delay handed on by the same aircraft's previous flight of the day, flight by flight.
WITH RECURSIVE timed AS (
  SELECT DISTINCT flight_id, tail_number, flight_date, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code,
         list_transform([sched_dep, actual_dep, sched_arr, actual_arr], lambda c: coalesce(60 * TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+):([+-]?[0-9]+):[^:]+:*$', 1) AS INTEGER)
                        + TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+):([+-]?[0-9]+):[^:]+:*$', 2) AS INTEGER), 0)) AS m
  FROM flights WHERE tail_number <> '' AND sched_dep <> '' AND actual_dep <> ''
), placed AS (
  SELECT *, greatest(m[2] - m[1], 0) AS late, greatest(m[4] - m[3], 0) AS arrived_late,
         row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY m[1], flight_id) AS place
  FROM timed WHERE year IS NOT NULL
), chained AS (
  SELECT year, carrier_code, tail_number, flight_date, place, late, arrived_late, 0 AS inherited, 0 AS depth FROM placed WHERE place = 1
  UNION ALL
  SELECT n.year, n.carrier_code, n.tail_number, n.flight_date, n.place, n.late, n.arrived_late, least(n.late, p.arrived_late),
         CASE WHEN least(n.late, p.arrived_late) > 0 THEN p.depth + 1 ELSE 0 END
  FROM chained p JOIN placed n ON n.tail_number = p.tail_number AND n.flight_date = p.flight_date AND n.place = p.place + 1
)
SELECT year, carrier_code, count(*) AS departures, CAST(sum(late) AS BIGINT) AS delay_minutes,
       CAST(sum(inherited) AS BIGINT) AS inherited_minutes, CAST(sum(late - inherited) AS BIGINT) AS new_minutes,
       max(depth) AS longest_chain
FROM chained GROUP BY 1, 2
