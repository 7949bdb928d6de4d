-- Departures, miles and missing distances per year and carrier.
SELECT TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS year, coalesce(carrier_code, '') AS carrier_code, count(*) AS departures,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(distance, '[0-9]+') THEN CAST(distance AS BIGINT) END), 0) AS BIGINT) AS miles,
       CAST(sum(CASE WHEN regexp_full_match(coalesce(distance, ''), '[0-9]+') THEN 0 ELSE 1 END) AS BIGINT) AS missing_distance
FROM flights WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL AND (actual_dep IS NOT NULL AND actual_dep <> '') GROUP BY 1, 2
