WITH timed AS (
    SELECT *, (epoch_us(arrival_time) - epoch_us(departure_time))::HUGEINT AS micros FROM flight
), longer AS (
    SELECT * FROM timed QUALIFY micros * count(micros) OVER () > sum(micros) OVER ()
)
SELECT flight_id, flight_number, origin.iata_code AS departure_airport,
       destination.iata_code AS arrival_airport, (micros // 1000000)::BIGINT AS duration_seconds
FROM longer
JOIN airport AS origin ON origin.airport_id = departure_airport_id
JOIN airport AS destination ON destination.airport_id = arrival_airport_id
ORDER BY micros DESC
