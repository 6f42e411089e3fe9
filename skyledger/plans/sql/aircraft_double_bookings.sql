WITH operating AS (
    SELECT * FROM flight
    WHERE flight_status IS DISTINCT FROM 'Cancelled' AND arrival_time > departure_time
)
SELECT DISTINCT a.flight_id, aircraft_id, a.departure_time, a.arrival_time
FROM operating AS a JOIN operating AS b USING (aircraft_id)
WHERE a.flight_id <> b.flight_id
  AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
