WITH check_ins AS (
    SELECT ticket_id, changed_at FROM ticket_changes
    WHERE op = 'update' AND old_checked_in IS FALSE AND checked_in IS TRUE
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
)
SELECT baggage_id, ticket_id,
       if(changed_at IS NULL, baggage_status, 'Checked-In') AS baggage_status,
       coalesce(changed_at, checked_in_time) AS checked_in_time,
       changed_at IS NOT NULL AS was_reset
FROM baggage LEFT JOIN check_ins USING (ticket_id)
