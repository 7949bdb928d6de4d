-- Departures per origin and year next to the previous year's.
WITH c AS (
  SELECT coalesce(origin, '') AS origin, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, count(*) AS departures
  FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_dep IS NOT NULL AND actual_dep <> '') GROUP BY 1, 2
)
SELECT c.origin, c.year, c.departures, coalesce(p.departures, 0) AS prev_departures,
       c.departures - coalesce(p.departures, 0) AS change
FROM c LEFT JOIN c p ON p.origin = c.origin AND p.year = c.year - 1
