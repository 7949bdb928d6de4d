-- Flights per tail with its credited carrier.
WITH pairs AS (
  SELECT coalesce(tail_number, '') AS tail_number, coalesce(carrier_code, '') AS carrier_code, count(*) AS n
  FROM flights GROUP BY 1, 2
), tails AS (
  SELECT tail_number, max(carrier_code) AS carrier_code, CAST(sum(n) AS BIGINT) AS flights,
         CAST(count(*) AS INTEGER) AS carriers
  FROM pairs GROUP BY tail_number
)
SELECT tail_number, carrier_code, flights FROM tails
