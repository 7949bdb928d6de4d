-- Tails registered more than once.
SELECT tail_number, count(*) AS registrations,
       CAST(count(DISTINCT (coalesce(manufacturer, ''), coalesce(model, ''))) AS INTEGER) AS types
FROM aircrafts GROUP BY tail_number HAVING count(*) > 1
