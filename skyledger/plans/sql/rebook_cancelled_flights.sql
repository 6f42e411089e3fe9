SELECT ticket_id, old.flight_id, new.flight_id AS new_flight_id,
       new.departure_time AS new_departure_time
FROM ticket
JOIN flight AS old USING (flight_id)
LEFT JOIN flight AS new
       ON new.departure_airport_id = old.departure_airport_id
      AND new.arrival_airport_id = old.arrival_airport_id
      AND new.departure_time > old.departure_time
      AND new.flight_status IS DISTINCT FROM 'Cancelled'
WHERE ticket_status = 'Valid' AND old.flight_status = 'Cancelled'
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY new.departure_time, new.flight_id) = 1
