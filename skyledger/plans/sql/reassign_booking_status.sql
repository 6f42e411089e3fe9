-- The rule with the greatest divisor that divides the id wins.
WITH rules (divisor, status) AS (VALUES (25, 'Cancelled'), (10, 'Pending'), (1, 'Confirmed'))
SELECT reservation_id, reservation_status AS old_status,
       if(reservation_id > 5000,
          (SELECT arg_max(status, divisor) FROM rules WHERE reservation_id % divisor = 0),
          reservation_status) AS reservation_status
FROM reservation
