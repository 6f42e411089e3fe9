WITH duties AS (
    SELECT DISTINCT crew_id, flight_id, departure_time, arrival_time
    FROM flight_crew JOIN flight USING (flight_id)
    WHERE flight_status IS DISTINCT FROM 'Cancelled' AND arrival_time > departure_time
)
SELECT crew_id, a.flight_id AS flight_a, b.flight_id AS flight_b,
       greatest(a.departure_time, b.departure_time) AS overlap_start,
       least(a.arrival_time, b.arrival_time) AS overlap_end
FROM duties AS a JOIN duties AS b USING (crew_id)
WHERE flight_a < flight_b AND overlap_start < overlap_end
