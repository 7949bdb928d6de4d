-- Flights rows whose date ends in the two-digit year 17.
SELECT flight_date, CAST(right(flight_date, 2) AS INTEGER) AS flight_year2
FROM flights
WHERE length(flight_date) >= 2
  AND regexp_full_match(right(flight_date, 2), '[0-9]{2}|[+-][0-9]')
  AND CAST(right(flight_date, 2) AS INTEGER) = 17
