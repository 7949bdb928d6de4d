-- Matched tails and flights per credited carrier and aircraft type.
WITH pairs AS (
  SELECT coalesce(tail_number, '') AS tail_number, coalesce(carrier_code, '') AS carrier_code, count(*) AS n
  FROM flights GROUP BY 1, 2
), tails AS (
  SELECT tail_number, max(carrier_code) AS carrier_code, CAST(sum(n) AS BIGINT) AS flights,
         CAST(count(*) AS INTEGER) AS carriers
  FROM pairs GROUP BY tail_number
)
SELECT t.carrier_code, coalesce(a.manufacturer, '') AS manufacturer, coalesce(a.model, '') AS model,
       count(*) AS tails, CAST(sum(t.flights) AS BIGINT) AS flights
FROM tails t JOIN aircrafts a ON a.tail_number = t.tail_number
GROUP BY 1, 2, 3
