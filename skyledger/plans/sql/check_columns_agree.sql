SELECT 'aircraft' AS table_name, aircraft_id AS row_id, 'maintenance_dates' AS rule_name
FROM aircraft WHERE next_maintenance_date < last_maintenance_date
UNION ALL
SELECT 'flight', flight_id, 'flight_route'
FROM flight WHERE departure_airport_id = arrival_airport_id
UNION ALL
SELECT 'flight', flight_id, 'flight_times'
FROM flight WHERE arrival_time <= departure_time
