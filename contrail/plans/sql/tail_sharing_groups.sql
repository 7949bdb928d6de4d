-- Groups of carriers linked by flying the same tail.
WITH RECURSIVE m AS (
  SELECT DISTINCT coalesce(carrier_code, '') AS c, tail_number AS t FROM flights WHERE tail_number IS NOT NULL AND tail_number <> ''
), links AS (
  SELECT DISTINCT a.c AS a, b.c AS b FROM m a JOIN m b ON a.t = b.t
), nodes AS (SELECT DISTINCT coalesce(carrier_code, '') AS c FROM flights
), reach(a, b) AS (
  SELECT c, c FROM nodes
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), g AS (SELECT a AS carrier_code, min(b) AS group_id FROM reach GROUP BY a)
SELECT carrier_code, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS INTEGER) AS group_size FROM g
