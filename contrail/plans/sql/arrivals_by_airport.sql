-- Arrived flights per destination in a year.
SELECT coalesce(destination, '') AS destination, count(*) AS arrivals
FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}} AND (actual_arr IS NOT NULL AND actual_arr <> '') GROUP BY 1
