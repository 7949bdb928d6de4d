-- Five most-flown aircraft types per year and carrier.
WITH pairs AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(tail_number, '') AS tail_number,
         coalesce(carrier_code, '') AS carrier_code, count(*) AS n
  FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL GROUP BY 1, 2, 3
), tails AS (
  SELECT year, tail_number, max(carrier_code) AS carrier_code, sum(n) AS n FROM pairs GROUP BY 1, 2
), types AS (
  SELECT t.year, t.carrier_code, coalesce(a.manufacturer, '') AS manufacturer, coalesce(a.model, '') AS model,
         CAST(sum(t.n) AS BIGINT) AS n
  FROM tails t JOIN aircrafts a ON a.tail_number = t.tail_number GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, carrier_code ORDER BY n DESC, manufacturer, model) AS rn FROM types
)
SELECT year, carrier_code,
       '[' || string_agg(manufacturer || ' ' || model || ' ' || CAST(n AS VARCHAR), ', ' ORDER BY rn) || ']' AS top_aircraft
FROM ranked WHERE rn <= 5 GROUP BY 1, 2
