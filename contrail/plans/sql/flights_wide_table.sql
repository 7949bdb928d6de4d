-- The typed flights with the names of their airline and aircraft.
WITH typed AS (
{{typed_flights}}
), registry AS (
{{current_aircraft_registry}}
), names AS (
  SELECT carrier_code, min(airline_name) AS airline_name FROM airlines GROUP BY 1
)
SELECT typed.*, airline_name, manufacturer, model
FROM typed LEFT JOIN names USING (carrier_code) LEFT JOIN registry USING (tail_number)
