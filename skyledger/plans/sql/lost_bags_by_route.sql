SELECT origin.city AS departure, destination.city AS arrival, count(*) AS lost_bags
FROM (SELECT ticket_id FROM baggage WHERE baggage_status = 'Lost')
JOIN ticket USING (ticket_id)
JOIN flight USING (flight_id)
JOIN airport AS origin ON origin.airport_id = departure_airport_id
JOIN airport AS destination ON destination.airport_id = arrival_airport_id
GROUP BY ALL
ORDER BY 3 DESC
