WITH purged AS (
    SELECT reservation_id FROM reservation
    WHERE reservation_status = 'Cancelled'
      AND reservation_timestamp < TIMESTAMPTZ '2023-07-01 00:00:00+00'
      AND total_price < 300
)
SELECT 'reservation' AS table_name, reservation_id AS row_id, reservation_id FROM purged
UNION ALL
SELECT 'ticket', ticket_id, reservation_id FROM purged JOIN ticket USING (reservation_id)
UNION ALL
SELECT 'baggage', baggage_id, reservation_id
FROM purged JOIN ticket USING (reservation_id) JOIN baggage USING (ticket_id)
