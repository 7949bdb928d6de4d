-- Cancelled flights per year, carrier and the reason last reported.
WITH last AS (
  SELECT flight_id, upper(trim(coalesce(cause, ''), ' ')) AS reason FROM cause_reports WHERE kind = 'cancellation'
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY report_id DESC) = 1
), f AS (
  SELECT DISTINCT flight_id, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code FROM flights WHERE coalesce(actual_dep, '') = ''
)
SELECT year, carrier_code, coalesce(reason, '') AS reason, count(*) AS cancelled
FROM f LEFT JOIN last USING (flight_id) WHERE year IS NOT NULL GROUP BY 1, 2, 3
