WITH keys (table_name, key) AS (
    SELECT 'airport', airport_id::TEXT FROM airport
    UNION ALL
    SELECT 'aircraft', aircraft_id::TEXT FROM aircraft
    UNION ALL
    SELECT 'passenger', passenger_id::TEXT FROM passenger
    UNION ALL
    SELECT 'crew', crew_id::TEXT FROM crew
    UNION ALL
    SELECT 'reservation', reservation_id::TEXT FROM reservation
    UNION ALL
    SELECT 'flight', flight_id::TEXT FROM flight
    UNION ALL
    SELECT 'ticket', ticket_id::TEXT FROM ticket
    UNION ALL
    SELECT 'baggage', baggage_id::TEXT FROM baggage
    UNION ALL
    SELECT 'flight_crew', flight_id || '/' || crew_id FROM flight_crew
), held AS (
    SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL
), names AS (
    SELECT unnest(['airport', 'aircraft', 'passenger', 'crew', 'reservation', 'flight', 'ticket',
                   'baggage', 'flight_crew']) AS table_name
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (key IS NOT NULL AND n > 1), 0)::BIGINT AS repeated_rows
FROM names LEFT JOIN held USING (table_name)
GROUP BY table_name
