-- Per carrier the five others with the highest cosine between their flights per airport.
WITH served AS (
  SELECT carrier_code, unnest([origin, destination]) AS airport FROM flights WHERE actual_dep <> '' AND carrier_code <> ''
), counts AS (
  SELECT carrier_code, airport, CAST(count(*) AS DOUBLE) AS n FROM served WHERE airport <> '' GROUP BY 1, 2
), norms AS (
  SELECT carrier_code, sqrt(sum(n * n)) AS norm FROM counts GROUP BY 1
), pairs AS (
  SELECT a.carrier_code, b.carrier_code AS similar_carrier, round(sum(a.n * b.n) / any_value(x.norm * y.norm), 9) AS similarity
  FROM counts a JOIN counts b ON a.airport = b.airport AND a.carrier_code <> b.carrier_code
  JOIN norms x ON x.carrier_code = a.carrier_code JOIN norms y ON y.carrier_code = b.carrier_code GROUP BY 1, 2
)
SELECT carrier_code, CAST(row_number() OVER (PARTITION BY carrier_code ORDER BY similarity DESC, similar_carrier) AS INTEGER) AS rank,
       similar_carrier, similarity
FROM pairs QUALIFY rank <= 5
