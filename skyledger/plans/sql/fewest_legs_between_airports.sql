WITH RECURSIVE routes AS (
    SELECT DISTINCT departure_airport_id AS origin, arrival_airport_id AS destination
    FROM flight
    WHERE flight_status IS DISTINCT FROM 'Cancelled'
      AND departure_airport_id IN (SELECT airport_id FROM airport)
      AND arrival_airport_id IN (SELECT airport_id FROM airport)
), walks AS (
    SELECT origin, destination, 1 AS legs FROM routes
    UNION
    SELECT walks.origin, routes.destination, legs + 1
    FROM walks JOIN routes ON routes.origin = walks.destination
    WHERE legs < (SELECT count(DISTINCT origin) FROM routes)
)
SELECT origin AS origin_airport_id, destination AS destination_airport_id, min(legs) AS legs
FROM walks
WHERE origin <> destination
GROUP BY ALL
