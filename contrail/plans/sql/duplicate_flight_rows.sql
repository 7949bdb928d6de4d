-- Flight ids with more than one row and whether the copies are identical.
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT flight_id, (SELECT count(*) FROM flights f WHERE f.flight_id = d.flight_id) AS copies, count(*) = 1 AS identical
FROM d GROUP BY flight_id
HAVING (SELECT count(*) FROM flights f WHERE f.flight_id = d.flight_id) > 1
