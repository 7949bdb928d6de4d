-- Flights and cancellations per year and carrier.
SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code, count(*) AS flights,
       CAST(sum(CASE WHEN (actual_dep IS NOT NULL AND actual_dep <> '') THEN 0 ELSE 1 END) AS BIGINT) AS cancelled
FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL GROUP BY 1, 2
