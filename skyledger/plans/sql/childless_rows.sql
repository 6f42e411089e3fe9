SELECT 'passenger' AS table_name, passenger_id AS row_id
FROM passenger ANTI JOIN reservation USING (passenger_id) ANTI JOIN ticket USING (passenger_id)
UNION ALL
SELECT 'reservation', reservation_id FROM reservation ANTI JOIN ticket USING (reservation_id)
UNION ALL
SELECT 'flight', flight_id FROM flight ANTI JOIN ticket USING (flight_id)
UNION ALL
SELECT 'aircraft', aircraft_id FROM aircraft ANTI JOIN flight USING (aircraft_id)
UNION ALL
SELECT 'crew', crew_id FROM crew ANTI JOIN flight_crew USING (crew_id)
