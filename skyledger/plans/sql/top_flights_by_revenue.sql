SELECT flight_id, flight_number, origin.city AS departure_city, destination.city AS arrival_city,
       count(*) AS tickets_sold, sum(fare)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT flight_id, fare FROM ticket WHERE ticket_status <> 'Refunded')
JOIN flight USING (flight_id)
JOIN airport AS origin ON origin.airport_id = departure_airport_id
JOIN airport AS destination ON destination.airport_id = arrival_airport_id
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, flight_id
LIMIT 10
