SELECT airport_name, count_if(flight_status = 'Delayed')::BIGINT AS delayed_flights
FROM flight JOIN airport ON airport_id = departure_airport_id
GROUP BY ALL
HAVING delayed_flights > 0
ORDER BY 2 DESC
