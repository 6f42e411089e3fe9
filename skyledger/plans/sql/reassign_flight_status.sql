-- The rule with the greatest divisor that divides the id wins.
WITH rules (divisor, status) AS (
    VALUES (50, 'Cancelled'), (15, 'Delayed'), (5, 'Arrived'), (3, 'Departed'), (1, 'Scheduled')
)
SELECT flight_id, flight_status AS old_status,
       (SELECT arg_max(status, divisor) FROM rules WHERE flight_id % divisor = 0) AS flight_status
FROM flight
