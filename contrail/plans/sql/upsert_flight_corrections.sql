-- Flights with delivered corrections merged by flight id.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT file_name, line_no, line, ingest_ts,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM first WHERE ingest_ts = first_ts
), fields AS (
  SELECT *, string_split(text, ',') AS fl FROM split
), c AS (
  SELECT TRY_CAST(fl[1] AS BIGINT) AS flight_id, fl[2] AS carrier_code, fl[3] AS flight_number, fl[4] AS flight_date, fl[5] AS origin, fl[6] AS destination, fl[7] AS tail_number, fl[8] AS sched_dep, fl[9] AS sched_arr, fl[10] AS actual_dep, fl[11] AS actual_arr, fl[12] AS distance, ingest_ts, file_name AS fn, line_no
  FROM fields WHERE line_no <> 1 AND len(fl) >= 12 AND regexp_full_match(fl[1], '[0-9]+')
), u AS (
  SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number, sched_dep, sched_arr,
         actual_dep, actual_arr, distance, 1 AS is_change, ingest_ts, fn, line_no FROM c WHERE flight_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number, sched_dep, sched_arr,
         actual_dep, actual_arr, distance, 0, NULL, NULL, NULL FROM flights
), r AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY is_change DESC, ingest_ts DESC NULLS LAST, fn DESC NULLS LAST,
                                line_no DESC NULLS LAST) AS rn FROM u
)
SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number, sched_dep, sched_arr,
       actual_dep, actual_arr, distance FROM r WHERE rn = 1
