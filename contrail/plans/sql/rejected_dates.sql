-- Flights rows whose date gives no year.
SELECT flight_id, flight_date
FROM flights
WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NULL
