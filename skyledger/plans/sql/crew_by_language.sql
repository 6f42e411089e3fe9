-- Of repeated member names the last counts, so the members are listed rather than looked up.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(crew_data) THEN crew_data ELSE '{}' END AS document FROM crew
), listed AS (
    SELECT crew_id, arg_max(member.value, member.id) AS languages
    FROM documents, json_each(document) AS member
    WHERE member.key = 'languages'
    GROUP BY crew_id
)
SELECT crew_id, full_name, crew_role, crew_data
FROM crew JOIN listed USING (crew_id)
WHERE list_contains(json_extract_string(languages, '$[*]'), 'Armenian')
