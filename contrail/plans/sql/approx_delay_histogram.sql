-- A year's scheduled flights per carrier and delay band (exact counts).
WITH f AS (
  SELECT *, greatest(ad_m - sd_m, 0) AS dep_late, greatest(aa_m - sa_m, 0) AS arr_late,
         greatest(ad_m - sd_m, 0) + greatest(aa_m - sa_m, 0) AS delay
  FROM (
    SELECT *, CASE WHEN len(sd) = 3 THEN CAST(sd[1] AS INTEGER) * 60 + CAST(sd[2] AS INTEGER) ELSE 0 END AS sd_m, CASE WHEN len(sa) = 3 THEN CAST(sa[1] AS INTEGER) * 60 + CAST(sa[2] AS INTEGER) ELSE 0 END AS sa_m, CASE WHEN len(ad) = 3 THEN CAST(ad[1] AS INTEGER) * 60 + CAST(ad[2] AS INTEGER) ELSE 0 END AS ad_m, CASE WHEN len(aa) = 3 THEN CAST(aa[1] AS INTEGER) * 60 + CAST(aa[2] AS INTEGER) ELSE 0 END AS aa_m
    FROM (
      SELECT *, TRY_CAST(NULLIF(regexp_extract(flight_date, '^([0-9]{4}|[+-][0-9]{3})', 1), '') AS INTEGER) AS fy,
             string_split(rtrim(coalesce(sched_dep, ''), ':'), ':') AS sd, string_split(rtrim(coalesce(sched_arr, ''), ':'), ':') AS sa,
             string_split(rtrim(coalesce(actual_dep, ''), ':'), ':') AS ad, string_split(rtrim(coalesce(actual_arr, ''), ':'), ':') AS aa
      FROM flights
    )
  )
), kept AS (
  SELECT coalesce(carrier_code, '') AS cc, * FROM f
  WHERE fy = {{year}} AND (sched_dep IS NOT NULL AND sched_dep <> '')
)
SELECT cc AS carrier_code, CASE WHEN delay >= 181 THEN '181+' WHEN delay >= 61 THEN '61-180' WHEN delay >= 16 THEN '16-60' WHEN delay >= 1 THEN '1-15' ELSE '0' END AS band, count(*) AS flights_estimate FROM kept GROUP BY 1, 2
