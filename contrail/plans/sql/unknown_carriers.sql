-- Flight carrier codes with no airlines row.
SELECT coalesce(carrier_code, '') AS carrier_code, count(*) AS flights
FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.carrier_code = coalesce(f.carrier_code, ''))
GROUP BY 1
