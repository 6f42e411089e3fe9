WITH departures AS (
    SELECT airport_id, flight_status,
           (epoch_us(actual_departure) - epoch_us(departure_time)) / 60e6 AS delay
    FROM flight JOIN airport ON airport_id = departure_airport_id
)
SELECT airport_id, count(*) AS flights, count(*) FILTER (delay > 15) AS late_flights,
       count(*) FILTER (flight_status = 'Delayed') AS marked_delayed,
       avg(delay) AS mean_delay, median(delay) AS median_delay, max(delay) AS max_delay
FROM departures
WHERE delay IS NOT NULL
GROUP BY airport_id
