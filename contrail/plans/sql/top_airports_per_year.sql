-- The three busiest departure airports of every year.
WITH c AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(origin, '') AS origin, count(*) AS departures
  FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_dep IS NOT NULL AND actual_dep <> '') GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY departures DESC, origin) AS INTEGER) AS rank FROM c)
SELECT year, rank, origin, departures FROM r WHERE rank <= 3
