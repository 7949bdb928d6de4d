-- Carrier codes listed in more than one airlines row.
SELECT carrier_code, count(*) AS rows, list_sort(list_distinct(list(airline_name))) AS names
FROM airlines GROUP BY carrier_code HAVING count(*) > 1
