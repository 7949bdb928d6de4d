-- One current registration per tail.
WITH d AS (SELECT DISTINCT * FROM aircrafts), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY tail_number ORDER BY
      CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(issue_date, 7, 4) <> '0000'
           THEN try_strptime(issue_date, '%m/%d/%Y') END DESC NULLS LAST,
      model DESC NULLS LAST, manufacturer DESC NULLS LAST, aircraft_type DESC NULLS LAST, status DESC NULLS LAST,
      year DESC NULLS LAST, engine_type DESC NULLS LAST, aircraft_category DESC NULLS LAST, issue_date DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY tail_number) AS registrations
  FROM d
)
SELECT tail_number, aircraft_type, manufacturer, issue_date, model, status, aircraft_category, engine_type, year, registrations
FROM r WHERE rn = 1
