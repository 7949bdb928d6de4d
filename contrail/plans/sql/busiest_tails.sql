-- The ten tails with most flights in a year.
WITH c AS (
  SELECT tail_number, count(*) AS flights FROM flights
  WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}} AND (tail_number IS NOT NULL AND tail_number <> '') GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, tail_number) AS INTEGER) AS rank, tail_number, flights
FROM c ORDER BY flights DESC, tail_number LIMIT 10
