SELECT aircraft_id, next_maintenance_date, aircraft_status AS old_status,
       if(next_maintenance_date <= DATE '2025-07-01', 'Maintenance', aircraft_status)
           AS aircraft_status
FROM aircraft
