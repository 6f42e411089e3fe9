SELECT reservation_id, count(ticket_id) AS ticket_count, r.total_price AS old_total,
       coalesce(sum(fare), 0)::DECIMAL(20, 2) AS total_price,
       (coalesce(sum(fare), 0) - r.total_price)::DECIMAL(21, 2) AS difference,
       (CASE WHEN abs(sum(fare)) > 99999999.99 THEN r.total_price ELSE coalesce(sum(fare), 0) END)
           ::DECIMAL(10, 2) AS written_total
FROM reservation AS r LEFT JOIN ticket USING (reservation_id)
GROUP BY reservation_id, r.total_price
