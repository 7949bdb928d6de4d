-- Per delivered file, valid, short and blank lines and the line ending.
WITH first AS (
  SELECT *, min(ingest_ts) OVER (PARTITION BY file_name) AS first_ts FROM flight_lines
), split AS (
  SELECT file_name, line_no, line, ingest_ts,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM first WHERE ingest_ts = first_ts
), fields AS (
  SELECT *, string_split(text, ',') AS fl FROM split
)
SELECT file_name, min(ingest_ts) AS ingest_ts,
       CAST(sum(CASE WHEN line_no <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS data_lines,
       CAST(sum(CASE WHEN line_no <> 1 AND len(fl) >= 12 THEN 1 ELSE 0 END) AS BIGINT) AS valid,
       CAST(sum(CASE WHEN line_no <> 1 AND len(fl) < 12 AND text <> '' THEN 1 ELSE 0 END) AS BIGINT) AS short,
       CAST(sum(CASE WHEN line_no <> 1 AND text = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank,
       bool_or(CASE WHEN line_no = 1 THEN suffix(line, chr(13)) END) AS crlf
FROM fields GROUP BY file_name
