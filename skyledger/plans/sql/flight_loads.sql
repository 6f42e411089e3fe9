WITH sold AS (
    SELECT * FROM ticket WHERE ticket_status <> 'Refunded'
), seats AS (
    SELECT flight_id, count(*) AS tickets, count(*) FILTER (checked_in) AS checked
    FROM sold GROUP BY ALL
), holds AS (
    SELECT flight_id, count(*) AS bags, sum(weight_kg) AS weight
    FROM sold JOIN baggage USING (ticket_id) GROUP BY ALL
), crews AS (
    SELECT flight_id, count(DISTINCT crew_id) AS members FROM flight_crew GROUP BY ALL
)
SELECT flight_id, seat_capacity, coalesce(tickets, 0) AS tickets_sold,
       coalesce(checked, 0) AS tickets_checked_in,
       CASE WHEN seat_capacity > 0 THEN tickets_sold / seat_capacity END AS load_factor,
       coalesce(bags, 0) AS bags, coalesce(weight, 0)::DECIMAL(15, 2) AS bag_weight_kg,
       coalesce(members, 0) AS crew_count
FROM flight
LEFT JOIN aircraft USING (aircraft_id)
LEFT JOIN seats USING (flight_id)
LEFT JOIN holds USING (flight_id)
LEFT JOIN crews USING (flight_id)
