-- Delivered rows flown more than 30 days before delivery.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT file_name, line_no, line, ingest_ts,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM first WHERE ingest_ts = first_ts
), fields AS (
  SELECT *, string_split(text, ',') AS fl FROM split
), v AS (
  SELECT file_name, line_no, fl[4] AS flight_date, ingest_ts,
         CASE WHEN regexp_matches(fl[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(fl[4], 1, 4) <> '0000'
              THEN CAST(try_strptime(substr(fl[4], 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM fields WHERE line_no <> 1 AND len(fl) >= 12
)
SELECT file_name, line_no, flight_date, ingest_ts,
       CAST(date_diff('day', d, CAST(timezone('UTC', ingest_ts) AS DATE)) AS INTEGER) AS days_late
FROM v WHERE d IS NOT NULL AND date_diff('day', d, CAST(timezone('UTC', ingest_ts) AS DATE)) > 30
