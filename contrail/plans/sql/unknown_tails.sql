-- Non-empty flown tails with no aircrafts row.
SELECT tail_number, count(*) AS flights, CAST(count(DISTINCT coalesce(carrier_code, '')) AS INTEGER) AS carriers
FROM flights f
WHERE (tail_number IS NOT NULL AND tail_number <> '') AND NOT EXISTS (SELECT 1 FROM aircrafts a WHERE a.tail_number = f.tail_number)
GROUP BY tail_number
