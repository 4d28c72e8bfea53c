WITH delivered AS (
    SELECT table_name, user_id AS id FROM {{delivered_user_lists}}
    UNION ALL SELECT table_name, place_id::VARCHAR FROM {{delivered_place_lists}}
    UNION ALL SELECT 'user_profiles', user_id FROM user_details WHERE user_id IS NOT NULL
), stored AS (
    SELECT table_name, user_id AS id FROM {{stored_user_lists}}
    UNION ALL SELECT table_name, place_id::VARCHAR FROM {{stored_place_lists}}
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
), counted AS (
    SELECT table_name, 1 AS earlier FROM stored
    UNION ALL BY NAME SELECT table_name, 1 AS later FROM stored ANTI JOIN delivered USING (table_name, id)
    UNION ALL BY NAME SELECT table_name, 1 AS later FROM delivered
    UNION ALL BY NAME SELECT table_name FROM {{warehouse_init}} WHERE table_name <> 'fct_visits'
    UNION ALL BY NAME SELECT 'fct_visits' AS table_name, *, 1 AS earlier, 1 AS later FROM fct_visits
    UNION ALL BY NAME SELECT 'fct_visits' AS table_name, *, 1 AS later FROM {{visit_fact_append}}
)
SELECT table_name, visit_year, visit_month, visit_day, count(earlier) AS rows_before, count(later) AS rows_after
FROM counted
GROUP BY ALL
