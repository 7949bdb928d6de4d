-- Departed flights per origin in a year.
SELECT coalesce(origin, '') AS origin, count(*) AS departures
FROM flights
WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}}
  AND actual_dep IS NOT NULL AND actual_dep <> ''
GROUP BY 1
