SELECT model, aircraft_status, count(aircraft_id) AS aircraft_count,
       min(next_maintenance_date) AS next_required_maintenance
FROM aircraft
GROUP BY ALL
ORDER BY 4 NULLS LAST
