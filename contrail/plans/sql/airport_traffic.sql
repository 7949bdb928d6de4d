-- Departures and arrivals per year and airport.
WITH e AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(origin, '') AS airport, 1 AS dep, 0 AS arr FROM flights
  WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_dep IS NOT NULL AND actual_dep <> '')
  UNION ALL
  SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER), coalesce(destination, ''), 0, 1 FROM flights
  WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_arr IS NOT NULL AND actual_arr <> '')
)
SELECT year, airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM e GROUP BY 1, 2
