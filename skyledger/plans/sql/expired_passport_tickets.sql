SELECT ticket_id, passenger_id, passport_expiry,
       (f.departure_time AT TIME ZONE 'UTC')::DATE AS travel_date,
       (travel_date - passport_expiry)::INT AS days_expired
FROM ticket
JOIN passenger USING (passenger_id)
JOIN flight AS f USING (flight_id)
JOIN airport AS origin ON origin.airport_id = departure_airport_id
JOIN airport AS destination ON destination.airport_id = arrival_airport_id
WHERE ticket_status <> 'Refunded' AND origin.country <> destination.country
  AND passport_expiry < travel_date
