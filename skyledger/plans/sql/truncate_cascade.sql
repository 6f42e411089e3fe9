WITH sizes (table_name, rows_before, rows_after, next_id) AS (
    SELECT 'airport', count(*), count(*), coalesce(max(airport_id), 0) + 1 FROM airport
    UNION ALL
    SELECT 'aircraft', count(*), count(*), coalesce(max(aircraft_id), 0) + 1 FROM aircraft
    UNION ALL
    SELECT 'passenger', count(*), 0, 1 FROM passenger
    UNION ALL
    SELECT 'crew', count(*), count(*), coalesce(max(crew_id), 0) + 1 FROM crew
    UNION ALL
    SELECT 'reservation', count(*), 0, 1 FROM reservation
    UNION ALL
    SELECT 'flight', count(*), count(*), coalesce(max(flight_id), 0) + 1 FROM flight
    UNION ALL
    SELECT 'ticket', count(*), 0, 1 FROM ticket
    UNION ALL
    SELECT 'baggage', count(*), 0, 1 FROM baggage
    UNION ALL
    SELECT 'flight_crew', count(*), count(*), NULL FROM flight_crew
)
SELECT * FROM sizes
