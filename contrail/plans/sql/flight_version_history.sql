-- Every flight record as it first was and after each delivered correction.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT ingest_ts, file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
  FROM first WHERE ingest_ts = first_ts AND line_no <> 1
), rows AS (
  SELECT ingest_ts, file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS flight_id, f[2:12] AS f FROM split
  WHERE len(f) >= 12 AND regexp_full_match(f[1], '[0-9]+')
  UNION ALL
  SELECT DISTINCT NULL, NULL, NULL, flight_id, [carrier_code, flight_number, flight_date, origin, destination, tail_number,
                                                sched_dep, sched_arr, actual_dep, actual_arr, distance] FROM flights
), last AS (
  SELECT * FROM rows WHERE flight_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id, ingest_ts ORDER BY file_name DESC, line_no DESC) = 1
), compared AS (
  SELECT *, list_transform(f, lambda x: coalesce(x, '')) AS content,
         lag(content) OVER (PARTITION BY flight_id ORDER BY ingest_ts NULLS FIRST) AS before FROM last
)
SELECT flight_id, CAST(row_number() OVER o AS INTEGER) AS version, ingest_ts AS valid_from, lead(ingest_ts) OVER o AS valid_to,
       f[1] AS carrier_code, f[2] AS flight_number, f[3] AS flight_date, f[4] AS origin, f[5] AS destination, f[6] AS tail_number,
       f[7] AS sched_dep, f[8] AS sched_arr, f[9] AS actual_dep, f[10] AS actual_arr, f[11] AS distance
FROM compared WHERE before IS NULL OR before <> content
WINDOW o AS (PARTITION BY flight_id ORDER BY ingest_ts NULLS FIRST)
