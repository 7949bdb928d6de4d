-- Each manufacturer's share of a year's flights with a registered aircraft.
WITH j AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(f.flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(a.manufacturer, '') AS manufacturer
  FROM flights f JOIN aircrafts a ON a.tail_number = coalesce(f.tail_number, '')
  WHERE TRY_CAST(NULLIF(regexp_extract(f.flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL
), g AS (SELECT year, manufacturer, count(*) AS flights FROM j GROUP BY 1, 2)
SELECT year, manufacturer, flights, flights / sum(flights) OVER (PARTITION BY year) AS share FROM g
