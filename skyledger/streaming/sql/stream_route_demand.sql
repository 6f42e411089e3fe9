WITH requests AS (
    SELECT DISTINCT request_id, flight_id, requested_at, unnest(range(7)) AS days_back
    FROM ticket_requests
    WHERE requested_at IS NOT NULL
)
SELECT date_trunc('day', requested_at AT TIME ZONE 'UTC') - to_days(days_back) AS window_start,
       departure_airport_id, arrival_airport_id, count(*) AS requests,
       count(*) FILTER (flight_status = 'Cancelled') AS on_cancelled_flights
FROM requests JOIN flight USING (flight_id)
WHERE departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
GROUP BY ALL
