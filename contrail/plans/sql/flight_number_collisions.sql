-- Natural keys held by more than one flight id.
SELECT coalesce(carrier_code, '') AS carrier_code, coalesce(flight_number, '') AS flight_number,
       coalesce(flight_date, '') AS flight_date, coalesce(origin, '') AS origin,
       count(DISTINCT flight_id) AS flight_ids, count(*) AS rows
FROM flights GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT flight_id) >= 2
