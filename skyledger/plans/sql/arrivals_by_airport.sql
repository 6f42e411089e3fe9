SELECT airport_id, airport_name, city, country, count(*) AS incoming_flights
FROM flight JOIN airport ON airport_id = arrival_airport_id
GROUP BY ALL
ORDER BY 5 DESC
