-- The mean is taken in whole cents, so that it is rounded only once.
WITH sums AS (
    SELECT cabin_class, sum(fare * 100)::HUGEINT AS cents, count(fare) AS n, count(*) AS tickets
    FROM ticket
    GROUP BY cabin_class
)
SELECT cabin_class,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
           AS average_fare,
       tickets AS number_of_tickets
FROM sums
ORDER BY 2 DESC NULLS FIRST
