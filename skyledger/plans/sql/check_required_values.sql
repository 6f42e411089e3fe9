WITH cells (table_name, row_id, column_name, is_missing) AS (
    SELECT 'airport', airport_id, name, value
    FROM (SELECT airport_id, COLUMNS(* EXCLUDE airport_id) IS NULL FROM airport)
    UNPIVOT (value FOR name IN (iata_code, airport_name, city, country))
    UNION ALL
    SELECT 'aircraft', aircraft_id, name, value
    FROM (SELECT aircraft_id, COLUMNS(* EXCLUDE aircraft_id) IS NULL FROM aircraft)
    UNPIVOT (value FOR name IN (registration_no, model, seat_capacity))
    UNION ALL
    SELECT 'passenger', passenger_id, name, value
    FROM (SELECT passenger_id, COLUMNS(* EXCLUDE passenger_id) IS NULL FROM passenger)
    UNPIVOT (value FOR name IN (fname, lname, email, passport_no, passport_expiry, date_of_birth,
        nationality))
    UNION ALL
    SELECT 'crew', crew_id, name, value
    FROM (SELECT crew_id, COLUMNS(* EXCLUDE crew_id) IS NULL FROM crew)
    UNPIVOT (value FOR name IN (full_name, crew_role))
    UNION ALL
    SELECT 'reservation', reservation_id, name, value
    FROM (SELECT reservation_id, COLUMNS(* EXCLUDE reservation_id) IS NULL FROM reservation)
    UNPIVOT (value FOR name IN (reference_code, total_price))
    UNION ALL
    SELECT 'flight', flight_id, name, value
    FROM (SELECT flight_id, COLUMNS(* EXCLUDE flight_id) IS NULL FROM flight)
    UNPIVOT (value FOR name IN (flight_number, departure_time, arrival_time))
    UNION ALL
    SELECT 'ticket', ticket_id, name, value
    FROM (SELECT ticket_id, COLUMNS(* EXCLUDE ticket_id) IS NULL FROM ticket)
    UNPIVOT (value FOR name IN (seat_number, cabin_class, fare))
    UNION ALL
    SELECT 'baggage', baggage_id, name, value
    FROM (SELECT baggage_id, COLUMNS(* EXCLUDE baggage_id) IS NULL FROM baggage)
    UNPIVOT (value FOR name IN (tag_number, weight_kg))
)
SELECT table_name, row_id, column_name FROM cells WHERE is_missing
