WITH turns AS (
    SELECT * FROM (SELECT DISTINCT * FROM ticket_changes)
    WINDOW history AS (PARTITION BY ticket_id ORDER BY change_id)
    QUALIFY op = 'delete'
         OR coalesce(lag(op) OVER history, 'delete') = 'delete'
         OR fare IS DISTINCT FROM lag(fare) OVER history
         OR ticket_status IS DISTINCT FROM lag(ticket_status) OVER history
)
SELECT ticket_id, change_id, fare, ticket_status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY change_id) AS valid_to
FROM turns
QUALIFY op <> 'delete'
