WITH RECURSIVE timetable AS (
    SELECT * FROM flight
    WHERE flight_status IS DISTINCT FROM 'Cancelled'
      AND departure_time >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND arrival_time > departure_time
      AND departure_airport_id IN (SELECT airport_id FROM airport)
      AND arrival_airport_id IN (SELECT airport_id FROM airport)
), journeys (origin, destination, landed) AS (
    SELECT departure_airport_id, arrival_airport_id, arrival_time FROM timetable
    UNION
    SELECT origin, arrival_airport_id, arrival_time
    FROM journeys JOIN timetable ON departure_airport_id = destination
    WHERE departure_time >= landed + INTERVAL 45 MINUTES
)
SELECT origin AS origin_airport_id, destination AS destination_airport_id,
       min(landed) AS earliest_arrival
FROM journeys
WHERE origin <> destination
GROUP BY ALL
