-- Routes whose flights disagree on the distance.
WITH v AS (
  SELECT coalesce(origin, '') AS origin, coalesce(destination, '') AS destination, CAST(distance AS BIGINT) AS d, count(*) AS n
  FROM flights WHERE regexp_full_match(distance, '[0-9]+') GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY n DESC, d) AS rn,
         count(*) OVER (PARTITION BY origin, destination) AS distinct_values,
         sum(n) OVER (PARTITION BY origin, destination) AS usable
  FROM v
)
SELECT origin, destination, d AS distance, distinct_values, CAST(usable - n AS BIGINT) AS off_rows
FROM r WHERE rn = 1 AND distinct_values >= 2
