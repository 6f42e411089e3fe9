WITH joined AS (
    SELECT ticket_id, f.flight_id IS NOT NULL AS matched,
           t.departure_time AS old_departure, t.arrival_time AS old_arrival,
           CASE WHEN matched THEN f.departure_time ELSE t.departure_time END AS departure_time,
           CASE WHEN matched THEN f.arrival_time ELSE t.arrival_time END AS arrival_time
    FROM ticket AS t LEFT JOIN flight AS f ON f.flight_id = t.flight_id
)
SELECT ticket_id, departure_time, arrival_time, matched,
       departure_time IS DISTINCT FROM old_departure
           OR arrival_time IS DISTINCT FROM old_arrival AS changed
FROM joined
