SELECT flight_id,
       count(DISTINCT crew_id) FILTER (crew_role = 'Captain') AS captains,
       count(DISTINCT crew_id) FILTER (crew_role = 'First Officer') AS first_officers,
       count(DISTINCT crew_id) FILTER (crew_role = 'Cabin Crew Lead') AS cabin_leads,
       count(DISTINCT crew_id) FILTER (crew_role = 'Cabin Crew') AS cabin_crew
FROM flight LEFT JOIN flight_crew USING (flight_id) LEFT JOIN crew USING (crew_id)
WHERE flight_status IS DISTINCT FROM 'Cancelled'
GROUP BY flight_id
HAVING 0 IN (captains, first_officers, cabin_leads, cabin_crew)
