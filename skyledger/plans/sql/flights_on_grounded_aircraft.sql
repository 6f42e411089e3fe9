SELECT f.flight_id, f.aircraft_id, f.departure_time, next_maintenance_date,
       CASE WHEN next_maintenance_date <= f.departure_time::DATE THEN 'due'
            WHEN aircraft_status = 'Maintenance' THEN 'maintenance'
            WHEN aircraft_status = 'Stored' THEN 'stored' END AS reason,
       count(t.ticket_id) AS tickets_sold,
       coalesce(sum(t.fare), 0)::DECIMAL(20, 2) AS revenue
FROM flight AS f
JOIN aircraft USING (aircraft_id)
LEFT JOIN ticket AS t ON t.flight_id = f.flight_id AND t.ticket_status <> 'Refunded'
WHERE f.departure_time >= '2025-07-01' AND flight_status IS DISTINCT FROM 'Cancelled'
  AND reason IS NOT NULL
GROUP BY ALL
