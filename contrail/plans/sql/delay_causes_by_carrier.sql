-- Minutes of delay per year, carrier and reported cause, with their share.
WITH last AS (
  SELECT flight_id, upper(trim(coalesce(cause, ''), ' ')) AS cause,
         CASE WHEN regexp_full_match(minutes, '[0-9]{1,9}') THEN CAST(minutes AS BIGINT) ELSE 0 END AS minutes
  FROM cause_reports WHERE kind = 'delay'
  QUALIFY row_number() OVER (PARTITION BY flight_id, upper(trim(coalesce(cause, ''), ' ')) ORDER BY report_id DESC) = 1
), f AS (
  SELECT DISTINCT flight_id, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code FROM flights
), sums AS (
  SELECT year, carrier_code, cause, count(*) AS flights, CAST(sum(minutes) AS BIGINT) AS minutes
  FROM last JOIN f USING (flight_id) WHERE year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, minutes / NULLIF(sum(minutes) OVER (PARTITION BY year, carrier_code), 0) AS minutes_share FROM sums
