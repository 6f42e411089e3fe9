WITH sizes AS (
    SELECT (count(*) + 23) // 24 AS flights, (count(*) + 3999) // 4000 AS fleet,
           greatest((count(*) + 239) // 240, 5) AS roster
    FROM ticket
), numbers AS (
    SELECT *, unnest(range(1, flights + 1)) AS f FROM sizes
)
SELECT f AS flight_id, 1 + (f + unnest(range(1, 6))) % roster AS crew_id,
       printf('FL%05d', f) AS flight_number, 1 + f % fleet AS aircraft_id,
       1 + f % 10 AS departure_airport_id, 1 + (f + 3) % 10 AS arrival_airport_id,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours(f) AS departure_time,
       departure_time + to_hours(2 + f % 8) AS arrival_time, 'Scheduled' AS flight_status
FROM numbers
