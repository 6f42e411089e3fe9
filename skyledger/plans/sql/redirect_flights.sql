WITH hubs (remainder, hub) AS (VALUES (0, 7), (1, 5), (2, 4), (3, 6)), judged AS (
    SELECT *,
           CASE WHEN hub IS NULL THEN 'kept'
                WHEN hub = departure_airport_id THEN 'refused'
                WHEN hub NOT IN (SELECT airport_id FROM airport) THEN 'refused'
                ELSE 'redirected' END AS outcome
    FROM flight LEFT JOIN hubs ON remainder = flight_id % 5
)
SELECT flight_id, departure_airport_id, arrival_airport_id AS old_arrival_airport_id,
       if(outcome = 'redirected', hub, arrival_airport_id) AS arrival_airport_id, outcome
FROM judged
