-- Parsed valid lines of each file's earliest delivery.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT file_name, line_no, line, ingest_ts,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM first WHERE ingest_ts = first_ts
), fields AS (
  SELECT *, string_split(text, ',') AS fl FROM split
)
SELECT file_name, line_no, fl[1] AS flight_id, fl[2] AS carrier_code, fl[3] AS flight_number, fl[4] AS flight_date, fl[5] AS origin, fl[6] AS destination, fl[7] AS tail_number, fl[8] AS sched_dep, fl[9] AS sched_arr, fl[10] AS actual_dep, fl[11] AS actual_arr, fl[12] AS distance
FROM fields WHERE line_no <> 1 AND len(fl) >= 12
