-- Registered tails that never appear in flights.
SELECT tail_number, min(manufacturer) AS manufacturer, min(model) AS model
FROM aircrafts a
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.tail_number = a.tail_number)
GROUP BY tail_number
