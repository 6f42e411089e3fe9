WITH RECURSIVE identifiers AS (
    SELECT passenger_id, kind,
           translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM passenger UNPIVOT (value FOR kind IN (email, passport_no))
), links AS (
    SELECT DISTINCT a.passenger_id, b.passenger_id AS other
    FROM identifiers AS a JOIN identifiers AS b USING (kind, folded)
    WHERE folded <> '' AND a.passenger_id <> b.passenger_id
), chains AS (
    SELECT * FROM links
    UNION
    SELECT chains.passenger_id, links.other
    FROM chains JOIN links ON links.passenger_id = chains.other
)
SELECT passenger_id, min(other) AS group_id, count(*) AS group_size FROM chains GROUP BY ALL
