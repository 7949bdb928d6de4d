-- Previous arrival lateness next to next departure lateness for same-day flights of a tail.
WITH f AS (
  SELECT *, greatest(ad_m - sd_m, 0) AS dep_late, greatest(aa_m - sa_m, 0) AS arr_late,
         greatest(ad_m - sd_m, 0) + greatest(aa_m - sa_m, 0) AS delay
  FROM (
    SELECT *, CASE WHEN len(sd) = 3 THEN CAST(sd[1] AS INTEGER) * 60 + CAST(sd[2] AS INTEGER) ELSE 0 END AS sd_m, CASE WHEN len(sa) = 3 THEN CAST(sa[1] AS INTEGER) * 60 + CAST(sa[2] AS INTEGER) ELSE 0 END AS sa_m, CASE WHEN len(ad) = 3 THEN CAST(ad[1] AS INTEGER) * 60 + CAST(ad[2] AS INTEGER) ELSE 0 END AS ad_m, CASE WHEN len(aa) = 3 THEN CAST(aa[1] AS INTEGER) * 60 + CAST(aa[2] AS INTEGER) ELSE 0 END AS aa_m
    FROM (
      SELECT *, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS fy,
             string_split(rtrim(coalesce(sched_dep, ''), ':'), ':') AS sd, string_split(rtrim(coalesce(sched_arr, ''), ':'), ':') AS sa,
             string_split(rtrim(coalesce(actual_dep, ''), ':'), ':') AS ad, string_split(rtrim(coalesce(actual_arr, ''), ':'), ':') AS aa
      FROM flights
    )
  )
), d AS (
  SELECT DISTINCT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number,
         sched_dep, sched_arr, actual_dep, actual_arr, distance, sd_m, dep_late, arr_late
  FROM f WHERE fy = {{year}} AND (tail_number IS NOT NULL AND tail_number <> '') AND (actual_dep IS NOT NULL AND actual_dep <> '')
), w AS (
  SELECT tail_number, flight_date, flight_id,
         lag(flight_id) OVER o AS prev_flight_id, lag(arr_late) OVER o AS prev_arr_late, dep_late,
         row_number() OVER o AS pos
  FROM d
  WINDOW o AS (PARTITION BY tail_number, flight_date ORDER BY sd_m, flight_id,
               carrier_code NULLS FIRST, flight_number NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST,
               sched_dep NULLS FIRST, sched_arr NULLS FIRST, actual_dep NULLS FIRST, actual_arr NULLS FIRST,
               distance NULLS FIRST)
)
SELECT tail_number, flight_date, flight_id, prev_flight_id, prev_arr_late, dep_late FROM w WHERE pos > 1
