-- The mean is taken in whole ten-thousandths, so that it is rounded only once.
WITH sums AS (
    SELECT cabin_class, sum(weight_kg * 10000)::HUGEINT AS units, count(weight_kg) AS n,
           count(*) AS bags
    FROM baggage JOIN ticket USING (ticket_id)
    GROUP BY cabin_class
)
SELECT cabin_class,
       ((sign(units) * ((2 * abs(units) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(7, 4)
           AS average_baggage_weight,
       bags AS baggage_count
FROM sums
ORDER BY 2 DESC NULLS FIRST
