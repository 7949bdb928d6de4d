-- Flights as a typed table, one row per flight id.
WITH d AS (SELECT DISTINCT * FROM flights), t AS (SELECT *, CASE
      WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND substr(flight_date, 1, 4) <> '0000'
        THEN CAST(try_strptime(substr(flight_date, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(flight_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
        THEN CAST(try_strptime(substr(flight_date, 1, 6) || '20' || substr(flight_date, 7, 2), '%d/%m/%Y') AS DATE)
    END AS fd FROM d)
SELECT flight_id, CAST(year(fd) AS INTEGER) AS flight_year, fd AS flight_date, NULLIF(carrier_code, '') AS carrier_code,
       CASE WHEN regexp_full_match(flight_number, '[0-9]+') THEN TRY_CAST(flight_number AS INTEGER) END AS flight_number, NULLIF(origin, '') AS origin, NULLIF(destination, '') AS destination,
       NULLIF(tail_number, '') AS tail_number,
       CASE WHEN regexp_full_match(rtrim(sched_dep, ':'), '[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?') THEN CASE WHEN (CAST(string_split(rtrim(sched_dep, ':'), ':')[1] AS INTEGER) <= 23 AND CAST(string_split(rtrim(sched_dep, ':'), ':')[2] AS INTEGER) <= 59) OR (CAST(string_split(rtrim(sched_dep, ':'), ':')[1] AS INTEGER) = 24 AND CAST(string_split(rtrim(sched_dep, ':'), ':')[2] AS INTEGER) = 0) THEN CAST(string_split(rtrim(sched_dep, ':'), ':')[1] AS INTEGER) * 60 + CAST(string_split(rtrim(sched_dep, ':'), ':')[2] AS INTEGER) END END AS sched_dep_min,
       CASE WHEN regexp_full_match(rtrim(sched_arr, ':'), '[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?') THEN CASE WHEN (CAST(string_split(rtrim(sched_arr, ':'), ':')[1] AS INTEGER) <= 23 AND CAST(string_split(rtrim(sched_arr, ':'), ':')[2] AS INTEGER) <= 59) OR (CAST(string_split(rtrim(sched_arr, ':'), ':')[1] AS INTEGER) = 24 AND CAST(string_split(rtrim(sched_arr, ':'), ':')[2] AS INTEGER) = 0) THEN CAST(string_split(rtrim(sched_arr, ':'), ':')[1] AS INTEGER) * 60 + CAST(string_split(rtrim(sched_arr, ':'), ':')[2] AS INTEGER) END END AS sched_arr_min,
       CASE WHEN regexp_full_match(rtrim(actual_dep, ':'), '[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?') THEN CASE WHEN (CAST(string_split(rtrim(actual_dep, ':'), ':')[1] AS INTEGER) <= 23 AND CAST(string_split(rtrim(actual_dep, ':'), ':')[2] AS INTEGER) <= 59) OR (CAST(string_split(rtrim(actual_dep, ':'), ':')[1] AS INTEGER) = 24 AND CAST(string_split(rtrim(actual_dep, ':'), ':')[2] AS INTEGER) = 0) THEN CAST(string_split(rtrim(actual_dep, ':'), ':')[1] AS INTEGER) * 60 + CAST(string_split(rtrim(actual_dep, ':'), ':')[2] AS INTEGER) END END AS actual_dep_min,
       CASE WHEN regexp_full_match(rtrim(actual_arr, ':'), '[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?') THEN CASE WHEN (CAST(string_split(rtrim(actual_arr, ':'), ':')[1] AS INTEGER) <= 23 AND CAST(string_split(rtrim(actual_arr, ':'), ':')[2] AS INTEGER) <= 59) OR (CAST(string_split(rtrim(actual_arr, ':'), ':')[1] AS INTEGER) = 24 AND CAST(string_split(rtrim(actual_arr, ':'), ':')[2] AS INTEGER) = 0) THEN CAST(string_split(rtrim(actual_arr, ':'), ':')[1] AS INTEGER) * 60 + CAST(string_split(rtrim(actual_arr, ':'), ':')[2] AS INTEGER) END END AS actual_arr_min,
       CASE WHEN regexp_full_match(distance, '[0-9]+') THEN TRY_CAST(distance AS INTEGER) END AS distance
FROM t
