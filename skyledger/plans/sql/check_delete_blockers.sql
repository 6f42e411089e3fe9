WITH links (parent_table, parent_id, child_table, child_column) AS (
    SELECT 'airport', airport_id, 'crew', 'airport_id' FROM crew
    WHERE airport_id IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'airport', departure_airport_id, 'flight', 'departure_airport_id' FROM flight
    WHERE departure_airport_id IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'airport', arrival_airport_id, 'flight', 'arrival_airport_id' FROM flight
    WHERE arrival_airport_id IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT 'aircraft', aircraft_id, 'flight', 'aircraft_id' FROM flight
    WHERE aircraft_id IN (SELECT aircraft_id FROM aircraft)
    UNION ALL
    SELECT 'passenger', passenger_id, 'reservation', 'passenger_id' FROM reservation
    WHERE passenger_id IN (SELECT passenger_id FROM passenger)
    UNION ALL
    SELECT 'passenger', passenger_id, 'ticket', 'passenger_id' FROM ticket
    WHERE passenger_id IN (SELECT passenger_id FROM passenger)
    UNION ALL
    SELECT 'flight', flight_id, 'ticket', 'flight_id' FROM ticket
    WHERE flight_id IN (SELECT flight_id FROM flight)
)
SELECT *, count(*) AS blocking_rows FROM links GROUP BY ALL
