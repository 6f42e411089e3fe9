WITH final AS (
    SELECT * FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
), tickets AS (
    SELECT ticket_id, reservation_id, fare FROM ticket ANTI JOIN final USING (ticket_id)
    UNION ALL
    SELECT ticket_id, reservation_id, fare FROM final WHERE op <> 'delete'
), named AS (
    SELECT DISTINCT unnest([reservation_id, old_reservation_id]) AS reservation_id
    FROM ticket_changes
)
SELECT reservation_id, count(ticket_id) AS ticket_count,
       coalesce(sum(fare), 0)::DECIMAL(20, 2) AS total_price
FROM named LEFT JOIN tickets USING (reservation_id)
WHERE reservation_id IS NOT NULL
GROUP BY reservation_id
