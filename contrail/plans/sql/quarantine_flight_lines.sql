-- Invalid data lines of each file's earliest delivery.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT file_name, line_no, line, ingest_ts,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM first WHERE ingest_ts = first_ts
), fields AS (
  SELECT *, string_split(text, ',') AS fl FROM split
)
SELECT file_name, line_no, line, CAST(len(fl) AS INTEGER) AS n_fields, CASE WHEN text = '' THEN 'blank' ELSE 'short' END AS reason
FROM fields WHERE line_no <> 1 AND len(fl) < 12
