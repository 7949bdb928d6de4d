-- Per airline name, the five most-flown aircraft types of its carrier code over all years.
WITH pairs AS (
  SELECT coalesce(tail_number, '') AS tail_number, coalesce(carrier_code, '') AS carrier_code, count(*) AS n
  FROM flights GROUP BY 1, 2
), tails AS (
  SELECT tail_number, max(carrier_code) AS carrier_code, sum(n) AS n FROM pairs GROUP BY tail_number
), types AS (
  SELECT t.carrier_code, coalesce(a.manufacturer, '') AS manufacturer, coalesce(a.model, '') AS model,
         CAST(sum(t.n) AS BIGINT) AS n
  FROM tails t JOIN aircrafts a ON a.tail_number = t.tail_number
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier_code ORDER BY n DESC, manufacturer, model) AS rn FROM types
), lists AS (
  SELECT carrier_code,
         '[' || string_agg(manufacturer || ' ' || model || ' ' || CAST(n AS VARCHAR), ', ' ORDER BY rn) || ']' AS top_aircraft
  FROM ranked WHERE rn <= 5
  GROUP BY carrier_code
)
SELECT a.airline_name, l.top_aircraft
FROM lists l JOIN airlines a ON a.carrier_code = l.carrier_code
ORDER BY 1, 2
