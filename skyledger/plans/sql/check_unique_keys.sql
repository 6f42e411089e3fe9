WITH keys (table_name, key_name, row_id, key) AS (
    SELECT 'airport', 'iata_code', airport_id, rtrim(iata_code, ' ') FROM airport
    UNION ALL
    SELECT 'aircraft', 'registration_no', aircraft_id, registration_no FROM aircraft
    UNION ALL
    SELECT 'passenger', 'email', passenger_id, email FROM passenger
    UNION ALL
    SELECT 'passenger', 'passport_no', passenger_id, passport_no FROM passenger
    UNION ALL
    SELECT 'crew', 'license_no', crew_id, license_no FROM crew
    UNION ALL
    SELECT 'crew', 'email', crew_id, email FROM crew
    UNION ALL
    SELECT 'reservation', 'reference_code', reservation_id, reference_code FROM reservation
    UNION ALL
    SELECT 'baggage', 'tag_number', baggage_id, tag_number FROM baggage
    UNION ALL
    SELECT 'ticket', 'passenger_flight', ticket_id, passenger_id || '/' || flight_id FROM ticket
)
SELECT table_name, key_name, row_id,
       min(row_id) OVER holders AS first_row_id, count(*) OVER holders AS rows_with_key
FROM keys
WHERE key IS NOT NULL
WINDOW holders AS (PARTITION BY table_name, key_name, key)
QUALIFY rows_with_key > 1
