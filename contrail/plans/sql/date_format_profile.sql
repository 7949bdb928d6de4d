-- Flights rows per kind of date text.
SELECT CASE
    WHEN flight_date IS NULL OR flight_date = '' THEN 'empty'
    WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(flight_date, 1, 4) <> '0000'
         AND try_strptime(flight_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
    WHEN TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) IS NOT NULL THEN 'year_prefix'
    WHEN regexp_full_match(flight_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN 'day_month_year'
    ELSE 'other' END AS category, count(*) AS rows
FROM flights GROUP BY 1
