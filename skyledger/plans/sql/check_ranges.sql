WITH found (table_name, row_id, column_name, bad_value) AS (
    SELECT 'airport', airport_id, 'latitude', latitude::DECIMAL(16, 6)
    FROM airport WHERE abs(latitude) > 90
    UNION ALL
    SELECT 'airport', airport_id, 'longitude', longitude::DECIMAL(16, 6)
    FROM airport WHERE abs(longitude) > 180
    UNION ALL
    SELECT 'aircraft', aircraft_id, 'seat_capacity', seat_capacity::DECIMAL(16, 6)
    FROM aircraft WHERE seat_capacity <= 0
    UNION ALL
    SELECT 'aircraft', aircraft_id, 'manufacture_year', manufacture_year::DECIMAL(16, 6)
    FROM aircraft WHERE manufacture_year < 1900
    UNION ALL
    SELECT 'reservation', reservation_id, 'total_price', total_price::DECIMAL(16, 6)
    FROM reservation WHERE total_price < 0
    UNION ALL
    SELECT 'ticket', ticket_id, 'fare', fare::DECIMAL(16, 6)
    FROM ticket WHERE fare < 0
    UNION ALL
    SELECT 'baggage', baggage_id, 'weight_kg', weight_kg::DECIMAL(16, 6)
    FROM baggage WHERE weight_kg <= 0
)
SELECT * FROM found
