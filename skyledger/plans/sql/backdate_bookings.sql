SELECT * REPLACE (TIMESTAMPTZ '2023-07-01 00:00:00+00' AS reservation_timestamp,
                  'Cancelled' AS reservation_status)
FROM reservation WHERE reservation_id <= 5000
UNION ALL
SELECT * FROM reservation WHERE reservation_id > 5000
