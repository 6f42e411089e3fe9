WITH legs AS (
    SELECT passenger_id, ticket_id, f.*,
           max(f.arrival_time) OVER (PARTITION BY passenger_id ORDER BY f.departure_time, ticket_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS landed
    FROM ticket JOIN flight AS f USING (flight_id)
    WHERE passenger_id IS NOT NULL AND ticket_status <> 'Refunded'
      AND f.arrival_time > f.departure_time
), numbered AS (
    SELECT *,
           count(*) FILTER (landed IS NULL OR departure_time > landed + INTERVAL 24 HOURS)
               OVER (PARTITION BY passenger_id ORDER BY departure_time, ticket_id) AS trip
    FROM legs
)
SELECT passenger_id, first(ticket_id ORDER BY departure_time, ticket_id) AS first_ticket_id,
       min(departure_time) AS trip_start, max(arrival_time) AS trip_end,
       first(departure_airport_id ORDER BY departure_time, ticket_id) AS origin_airport_id,
       last(arrival_airport_id ORDER BY departure_time, ticket_id) AS final_airport_id,
       count(*) AS tickets
FROM numbered
GROUP BY passenger_id, trip
