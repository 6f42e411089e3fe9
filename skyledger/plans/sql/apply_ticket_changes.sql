WITH final AS (
    SELECT *,
           bool_or(op = 'insert' OR op = 'update' AND flight_id IS DISTINCT FROM old_flight_id)
               OVER (PARTITION BY ticket_id) AS restamped
    FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
)
SELECT * FROM ticket ANTI JOIN final USING (ticket_id)
UNION ALL
SELECT c.ticket_id, c.reservation_id, c.passenger_id, c.flight_id, c.seat_number, c.cabin_class,
       c.fare, c.ticket_status, c.checked_in,
       if(restamped OR t.ticket_id IS NULL, f.departure_time, t.departure_time),
       if(restamped OR t.ticket_id IS NULL, f.arrival_time, t.arrival_time)
FROM final AS c
LEFT JOIN ticket AS t ON t.ticket_id = c.ticket_id
LEFT JOIN flight AS f ON f.flight_id = c.flight_id
WHERE op <> 'delete'
