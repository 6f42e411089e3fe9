SELECT flight_status, count(flight_id) AS number_of_flights
FROM flight
GROUP BY ALL
ORDER BY 2 DESC
