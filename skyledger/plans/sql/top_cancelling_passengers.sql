SELECT passenger_id, fname, lname,
       count_if(reservation_status = 'Cancelled')::BIGINT AS cancelled_bookings
FROM reservation JOIN passenger USING (passenger_id)
GROUP BY ALL
HAVING cancelled_bookings > 0
ORDER BY cancelled_bookings DESC, passenger_id
LIMIT 20
