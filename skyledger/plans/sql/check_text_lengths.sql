WITH cells (table_name, row_id, column_name, text) AS (
    SELECT 'airport', airport_id, name, value
    FROM airport
    UNPIVOT (value FOR name IN (iata_code, airport_name, city, country))
    UNION ALL
    SELECT 'aircraft', aircraft_id, name, value
    FROM aircraft
    UNPIVOT (value FOR name IN (registration_no, model, aircraft_status))
    UNION ALL
    SELECT 'passenger', passenger_id, name, value
    FROM passenger
    UNPIVOT (value FOR name IN (fname, lname, email, nationality, phone_number, passport_no))
    UNION ALL
    SELECT 'crew', crew_id, name, value
    FROM crew
    UNPIVOT (value FOR name IN (full_name, email, license_no, crew_role, phone_number))
    UNION ALL
    SELECT 'reservation', reservation_id, name, value
    FROM reservation
    UNPIVOT (value FOR name IN (reference_code, channel, reservation_status))
    UNION ALL
    SELECT 'flight', flight_id, name, value
    FROM flight
    UNPIVOT (value FOR name IN (flight_number, flight_status))
    UNION ALL
    SELECT 'ticket', ticket_id, name, value
    FROM ticket
    UNPIVOT (value FOR name IN (seat_number, cabin_class, ticket_status))
    UNION ALL
    SELECT 'baggage', baggage_id, name, value
    FROM baggage
    UNPIVOT (value FOR name IN (tag_number, baggage_status))
)
SELECT table_name, row_id, column_name, length(rtrim(text, ' '))::INT AS text_length,
       CASE WHEN column_name = 'iata_code' THEN 3
            WHEN column_name IN ('reference_code', 'flight_number', 'seat_number') THEN 10
            WHEN column_name IN ('registration_no', 'channel', 'cabin_class', 'tag_number') THEN 20
            WHEN column_name LIKE '%status' THEN 20
            WHEN column_name IN ('phone_number', 'passport_no', 'crew_role') THEN 30
            WHEN column_name IN ('model', 'license_no') THEN 50
            ELSE 100 END AS max_length
FROM cells
WHERE text_length > max_length
