WITH dated AS (
    SELECT date_trunc('month', reservation_timestamp AT TIME ZONE 'UTC') AS month, total_price
    FROM reservation
)
SELECT month, count(*) AS reservations, sum(total_price)::DECIMAL(20, 2) AS revenue
FROM dated
GROUP BY ALL
ORDER BY 1 NULLS LAST
