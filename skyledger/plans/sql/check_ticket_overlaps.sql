WITH active AS (
    SELECT *, coalesce(departure_time, '-infinity') AS opens,
           coalesce(arrival_time, 'infinity') AS closes
    FROM ticket
    WHERE passenger_id IS NOT NULL AND ticket_status <> 'Refunded'
), pairs AS (
    SELECT a.passenger_id, a.ticket_id
    FROM active AS a JOIN active AS b USING (passenger_id)
    WHERE a.ticket_id <> b.ticket_id AND greatest(a.opens, b.opens) < least(a.closes, b.closes)
)
SELECT ticket_id, passenger_id, departure_time, arrival_time,
       CASE WHEN closes < opens THEN 'reversed' ELSE 'overlap' END AS problem
FROM active
WHERE closes < opens OR ticket_id IN (SELECT ticket_id FROM pairs)
