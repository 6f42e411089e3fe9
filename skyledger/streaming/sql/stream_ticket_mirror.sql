SELECT ticket_id, change_id AS last_change_id, changed_at, op = 'delete' AS deleted,
       if(op = 'delete', NULL, COLUMNS(['reservation_id', 'passenger_id', 'flight_id',
           'seat_number', 'cabin_class', 'fare', 'ticket_status', 'checked_in']))
FROM ticket_changes
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
