SELECT ticket_id, cabin_class, fare, reference_code, fname || ' ' || lname AS passenger_name,
       nationality, flight_number, f.departure_time AS scheduled_departure,
       origin.iata_code AS origin_code, destination.iata_code AS destination_code, model,
       (SELECT count(*) FROM baggage AS b WHERE b.ticket_id = t.ticket_id) AS bags,
       (SELECT coalesce(sum(weight_kg), 0)::DECIMAL(15, 2)
        FROM baggage AS b WHERE b.ticket_id = t.ticket_id) AS bag_weight_kg
FROM ticket AS t
LEFT JOIN passenger USING (passenger_id)
LEFT JOIN reservation USING (reservation_id)
LEFT JOIN flight AS f USING (flight_id)
LEFT JOIN aircraft USING (aircraft_id)
LEFT JOIN airport AS origin ON origin.airport_id = departure_airport_id
LEFT JOIN airport AS destination ON destination.airport_id = arrival_airport_id
