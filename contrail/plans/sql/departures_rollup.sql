-- Departed flights per year and carrier with subtotals and a total.
SELECT year, carrier_code, count(*) AS departures FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code FROM flights
  WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_dep IS NOT NULL AND actual_dep <> '')
) GROUP BY ROLLUP (year, carrier_code)
