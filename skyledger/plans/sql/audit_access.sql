WITH folded AS (
    -- Text with other than ASCII letters names no verb or table.
    SELECT DISTINCT *,
           if(regexp_full_match(verb, '[A-Za-z]+'), lower(verb), NULL) AS action,
           if(regexp_full_match(target_table, '[A-Za-z_]+'), lower(target_table), NULL) AS target
    FROM statement_log
), owned AS (
    SELECT *,
           CASE WHEN target IN ('flight', 'aircraft', 'crew', 'flight_crew') THEN 'operations'
                WHEN target IN ('ticket', 'reservation', 'passenger', 'baggage') THEN 'agent'
                WHEN target = 'airport' THEN 'administrator' END AS owning_role
    FROM folded
), judged AS (
    SELECT *,
           (owning_role IS NOT NULL AND list_contains(role_names, 'administrator')
            OR list_contains(role_names, owning_role) AND action IN ('select', 'insert', 'update')
           ) IS NOT TRUE AS is_denied
    FROM owned
)
SELECT log_id, logged_at, login_name, verb, target_table FROM judged WHERE is_denied
