WITH counted AS (
    SELECT flight_id,
           (SELECT count(*) FROM ticket AS t WHERE t.flight_id = f.flight_id) AS tickets,
           (SELECT count(*) FROM flight_crew AS c WHERE c.flight_id = f.flight_id) AS assignments
    FROM flight AS f
    WHERE flight_status = 'Cancelled'
)
SELECT flight_id, tickets AS blocking_tickets, tickets = 0 AS deleted,
       if(tickets = 0, assignments, 0) AS assignments_deleted
FROM counted
