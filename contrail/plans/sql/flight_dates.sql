-- Every flights row dated in a year, with its year.
SELECT flight_date,
       TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS flight_year
FROM flights
WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}}
