SELECT flight_id, seat_number, count(*) AS tickets,
       count(*) FILTER (checked_in) AS tickets_checked_in, min(ticket_id) AS first_ticket_id
FROM ticket
WHERE ticket_status <> 'Refunded' AND flight_id IS NOT NULL AND seat_number IS NOT NULL
GROUP BY ALL
HAVING tickets > 1
