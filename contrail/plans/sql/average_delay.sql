-- Truncated mean delay per airline name for a year, one row per matching airlines row.
WITH clocks AS (
  SELECT coalesce(carrier_code, '') AS carrier_code,
         string_split(rtrim(coalesce(sched_dep, ''), ':'), ':') AS sd,
         string_split(rtrim(coalesce(sched_arr, ''), ':'), ':') AS sa,
         string_split(rtrim(coalesce(actual_dep, ''), ':'), ':') AS ad,
         string_split(rtrim(coalesce(actual_arr, ''), ':'), ':') AS aa
  FROM flights
  WHERE TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) = {{year}}
    AND sched_dep IS NOT NULL AND sched_dep <> ''
), minutes AS (
  SELECT carrier_code,
         CASE WHEN len(sd) = 3 THEN CAST(sd[1] AS INTEGER) * 60 + CAST(sd[2] AS INTEGER) ELSE 0 END AS sd_m,
         CASE WHEN len(sa) = 3 THEN CAST(sa[1] AS INTEGER) * 60 + CAST(sa[2] AS INTEGER) ELSE 0 END AS sa_m,
         CASE WHEN len(ad) = 3 THEN CAST(ad[1] AS INTEGER) * 60 + CAST(ad[2] AS INTEGER) ELSE 0 END AS ad_m,
         CASE WHEN len(aa) = 3 THEN CAST(aa[1] AS INTEGER) * 60 + CAST(aa[2] AS INTEGER) ELSE 0 END AS aa_m
  FROM clocks
), per_code AS (
  SELECT carrier_code,
         CAST(sum(greatest(ad_m - sd_m, 0) + greatest(aa_m - sa_m, 0)) AS BIGINT) // count(*) AS avg_delay_minutes
  FROM minutes
  GROUP BY carrier_code
)
SELECT a.airline_name, p.avg_delay_minutes
FROM per_code p JOIN airlines a ON a.carrier_code = p.carrier_code
ORDER BY 1, 2
