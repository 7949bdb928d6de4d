-- Departed flights per carrier and origin in a year with the carrier share.
WITH c AS (
  SELECT coalesce(carrier_code, '') AS carrier_code, coalesce(origin, '') AS origin, count(*) AS departures
  FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}} AND (actual_dep IS NOT NULL AND actual_dep <> '') GROUP BY 1, 2
)
SELECT carrier_code, origin, departures, departures / sum(departures) OVER (PARTITION BY carrier_code) AS carrier_share FROM c
