WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'crew', 'airport_id', airport_id FROM crew
    WHERE airport_id NOT IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'flight', 'departure_airport_id', departure_airport_id FROM flight
    WHERE departure_airport_id NOT IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'flight', 'arrival_airport_id', arrival_airport_id FROM flight
    WHERE arrival_airport_id NOT IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'flight', 'aircraft_id', aircraft_id FROM flight
    WHERE aircraft_id NOT IN (SELECT aircraft_id FROM aircraft)
    UNION ALL
    SELECT 'reservation', 'passenger_id', passenger_id FROM reservation
    WHERE passenger_id NOT IN (SELECT passenger_id FROM passenger)
    UNION ALL
    SELECT 'ticket', 'passenger_id', passenger_id FROM ticket
    WHERE passenger_id NOT IN (SELECT passenger_id FROM passenger)
    UNION ALL
    SELECT 'ticket', 'flight_id', flight_id FROM ticket
    WHERE flight_id NOT IN (SELECT flight_id FROM flight)
    UNION ALL
    SELECT 'ticket', 'reservation_id', reservation_id FROM ticket
    WHERE reservation_id NOT IN (SELECT reservation_id FROM reservation)
    UNION ALL
    SELECT 'baggage', 'ticket_id', ticket_id FROM baggage
    WHERE ticket_id NOT IN (SELECT ticket_id FROM ticket)
    UNION ALL
    SELECT 'flight_crew', 'flight_id', flight_id FROM flight_crew
    WHERE flight_id NOT IN (SELECT flight_id FROM flight)
    UNION ALL
    SELECT 'flight_crew', 'crew_id', crew_id FROM flight_crew
    WHERE crew_id NOT IN (SELECT crew_id FROM crew)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
