WITH sales AS (
    SELECT flight_id, count(*) AS tickets, sum(fare) AS fares
    FROM ticket WHERE ticket_status <> 'Refunded' GROUP BY ALL
), holds AS (
    SELECT flight_id, count(*) AS carried, count(*) FILTER (baggage_status = 'Lost') AS lost
    FROM ticket JOIN baggage USING (ticket_id) GROUP BY ALL
)
SELECT departure_airport_id, arrival_airport_id,
       date_trunc('month', departure_time AT TIME ZONE 'UTC') AS month,
       count(*) AS flights,
       count(*) FILTER (flight_status = 'Delayed') AS delayed_flights,
       count(*) FILTER (flight_status = 'Cancelled') AS cancelled_flights,
       coalesce(sum(tickets), 0)::BIGINT AS tickets_sold,
       coalesce(sum(fares), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(carried), 0)::BIGINT AS bags,
       coalesce(sum(lost), 0)::BIGINT AS lost_bags
FROM flight LEFT JOIN sales USING (flight_id) LEFT JOIN holds USING (flight_id)
WHERE departure_time IS NOT NULL
  AND departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
GROUP BY ALL
