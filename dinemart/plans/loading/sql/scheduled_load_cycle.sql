WITH delivered AS (
    SELECT table_name, id FROM {{pending_list_rows}}
    UNION ALL SELECT 'user_profiles', user_id FROM {{pending_lines}} WHERE verdict = 'accepted' AND feed = 'users'
    UNION ALL SELECT 'fct_visits', NULL FROM {{pending_new_visits}}
), stored AS (
    SELECT table_name, user_id AS id FROM {{stored_user_lists}}
    UNION ALL SELECT table_name, place_id::VARCHAR FROM {{stored_place_lists}}
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
    UNION ALL SELECT 'fct_visits', NULL FROM fct_visits
), events AS (
    SELECT table_name, 'before' AS event FROM stored
    UNION ALL SELECT table_name, 'removed' FROM stored SEMI JOIN delivered USING (table_name, id)
    UNION ALL SELECT table_name, 'added' FROM delivered
    UNION ALL SELECT DISTINCT table_name, NULL FROM {{warehouse_init}}
)
SELECT table_name,
    count(*) FILTER (event = 'before') AS rows_before,
    count(*) FILTER (event = 'removed') AS rows_removed,
    count(*) FILTER (event = 'added') AS rows_added,
    rows_before - rows_removed + rows_added AS rows_after,
    rows_after AS rows_after_rerun
FROM events
GROUP BY table_name
