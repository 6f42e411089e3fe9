SELECT * REPLACE (if(baggage_id % 250 = 0, 35, weight_kg)::DECIMAL(5, 2) AS weight_kg,
                  if(baggage_id % 250 = 0, true, is_oversized) AS is_oversized,
                  if(baggage_id % 1000 = 0, 'Lost', baggage_status) AS baggage_status)
FROM baggage
