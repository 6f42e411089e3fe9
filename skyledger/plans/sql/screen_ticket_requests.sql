SELECT DISTINCT request_id, flight_id, flight_status IS DISTINCT FROM 'Cancelled' AS admitted,
       if(admitted, NULL, 'Cannot create ticket: flight ' || flight_id || ' is cancelled')
           AS reason,
       departure_time, arrival_time
FROM ticket_requests LEFT JOIN flight USING (flight_id)
