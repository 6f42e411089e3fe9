WITH duties AS (
    SELECT DISTINCT crew_id, flight_id, departure_time, arrival_time
    FROM flight_crew JOIN flight USING (flight_id)
    WHERE flight_status IS DISTINCT FROM 'Cancelled' AND arrival_time > departure_time
)
SELECT crew_id, a.flight_id, a.departure_time, count(*) AS flights_28d,
       sum(epoch_us(b.arrival_time) - epoch_us(b.departure_time)) / 3600e6 AS hours_28d
FROM duties AS a JOIN duties AS b USING (crew_id)
WHERE b.departure_time <= a.departure_time
  AND b.departure_time > a.departure_time - INTERVAL 672 HOURS
GROUP BY ALL
