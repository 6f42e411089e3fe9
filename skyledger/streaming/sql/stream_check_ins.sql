SELECT DISTINCT change_id, baggage_id, ticket_id, baggage_status AS stored_status,
       'Checked-In' AS baggage_status, changed_at AS checked_in_time
FROM ticket_changes JOIN baggage USING (ticket_id)
WHERE op = 'update' AND old_checked_in IS FALSE AND checked_in IS TRUE
