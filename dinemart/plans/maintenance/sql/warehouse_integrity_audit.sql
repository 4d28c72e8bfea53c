WITH keys AS (
    SELECT 'user_profiles' AS table_name, [user_id] AS key, user_id FROM user_profiles
    UNION ALL SELECT table_name, [user_id, attr_value], user_id FROM {{stored_user_lists}}
    UNION ALL SELECT table_name, [place_id::VARCHAR, attr_value], NULL FROM {{stored_place_lists}}
    UNION ALL SELECT 'fct_visits', [user_id, place_id::VARCHAR, visit_date::VARCHAR], user_id FROM fct_visits
), counted AS (
    SELECT table_name, count(key) AS total_rows,
        count(key) FILTER (list_count(key) < len(key)) AS null_key,
        total_rows - null_key - count(DISTINCT key) FILTER (list_count(key) = len(key)) AS repeated_key,
        count(user_id) FILTER (
            NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = keys.user_id)
        ) AS orphan_user
    FROM (SELECT DISTINCT table_name FROM {{warehouse_init}}) LEFT JOIN keys USING (table_name)
    GROUP BY table_name
)
SELECT table_name, 'null_key' AS check_name, null_key AS bad_rows, total_rows FROM counted
UNION ALL SELECT table_name, 'repeated_key', repeated_key, total_rows FROM counted
UNION ALL SELECT table_name, 'orphan_user', orphan_user, total_rows FROM counted
    WHERE table_name IN ('fct_visits', 'user_cuisines', 'user_payment_methods')
UNION ALL SELECT 'fct_visits', 'orphan_place',
    count(place_id) FILTER (NOT EXISTS (SELECT 1 FROM {{stored_place_lists}} p WHERE p.place_id = v.place_id)), count(*)
    FROM fct_visits v
UNION ALL SELECT 'fct_visits', 'wrong_partition',
    count(visit_date) FILTER (
        visit_year IS DISTINCT FROM year(visit_date) OR visit_month IS DISTINCT FROM month(visit_date)
        OR visit_day IS DISTINCT FROM day(visit_date)
    ), count(*)
    FROM fct_visits
