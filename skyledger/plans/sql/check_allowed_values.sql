WITH found (table_name, row_id, column_name, bad_value) AS (
    SELECT 'aircraft', aircraft_id, 'aircraft_status', aircraft_status FROM aircraft
    WHERE aircraft_status NOT IN ('Active', 'Maintenance', 'Stored')
    UNION ALL
    SELECT 'crew', crew_id, 'crew_role', crew_role FROM crew
    WHERE crew_role NOT IN ('Captain', 'First Officer', 'Cabin Crew Lead', 'Cabin Crew')
    UNION ALL
    SELECT 'reservation', reservation_id, 'reservation_status', reservation_status FROM reservation
    WHERE reservation_status NOT IN ('Confirmed', 'Pending', 'Cancelled')
    UNION ALL
    SELECT 'flight', flight_id, 'flight_status', flight_status FROM flight
    WHERE flight_status NOT IN ('Scheduled', 'Delayed', 'Departed', 'Arrived', 'Cancelled')
    UNION ALL
    SELECT 'ticket', ticket_id, 'cabin_class', cabin_class FROM ticket
    WHERE cabin_class NOT IN ('Economy', 'Business', 'First')
    UNION ALL
    SELECT 'ticket', ticket_id, 'ticket_status', ticket_status FROM ticket
    WHERE ticket_status NOT IN ('Valid', 'Used', 'Refunded')
    UNION ALL
    SELECT 'baggage', baggage_id, 'baggage_status', baggage_status FROM baggage
    WHERE baggage_status NOT IN ('Checked-In', 'Loaded', 'Transited', 'Claimed', 'Lost')
)
SELECT * FROM found
