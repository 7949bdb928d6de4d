-- Files delivered more than once.
WITH d AS (SELECT file_name, ingest_ts, count(*) AS n FROM flight_lines GROUP BY 1, 2)
SELECT file_name, CAST(count(*) AS INTEGER) AS deliveries, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
       arg_min(n, ingest_ts) AS lines_per_delivery
FROM d GROUP BY file_name HAVING count(*) > 1
