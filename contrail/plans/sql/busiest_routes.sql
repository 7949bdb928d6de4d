-- The ten most-flown routes of a year.
SELECT coalesce(origin, '') AS origin, coalesce(destination, '') AS destination, count(*) AS departures
FROM flights
WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}} AND (actual_dep IS NOT NULL AND actual_dep <> '')
GROUP BY 1, 2 ORDER BY departures DESC, origin, destination LIMIT 10
