WITH changes AS (
    SELECT *, lag(change_id) OVER (PARTITION BY ticket_id ORDER BY change_id) AS previous_change_id
    FROM (SELECT DISTINCT * FROM ticket_changes)
), states AS (
    SELECT ticket_id, change_id, reservation_id, flight_id, fare, checked_in
    FROM changes WHERE op <> 'delete'
    UNION ALL
    SELECT ticket_id, NULL, reservation_id, flight_id, fare, checked_in FROM ticket
)
SELECT c.change_id, c.ticket_id, previous_change_id,
       CASE WHEN op = 'insert' THEN if(s.ticket_id IS NULL, NULL, 'inserted_twice')
            WHEN s.ticket_id IS NULL THEN 'no_such_ticket'
            WHEN s.reservation_id IS DISTINCT FROM old_reservation_id
              OR s.flight_id IS DISTINCT FROM old_flight_id
              OR s.fare IS DISTINCT FROM old_fare
              OR s.checked_in IS DISTINCT FROM old_checked_in THEN 'old_values_differ'
       END AS problem
FROM changes AS c
LEFT JOIN states AS s
       ON s.ticket_id = c.ticket_id AND s.change_id IS NOT DISTINCT FROM previous_change_id
