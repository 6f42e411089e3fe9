SELECT c.crew_id, count(a.crew_id) AS assignments_deleted,
       count(DISTINCT flight_id) AS flights_affected
FROM crew AS c LEFT JOIN flight_crew AS a ON a.crew_id = c.crew_id
WHERE license_no IS NULL
GROUP BY c.crew_id
