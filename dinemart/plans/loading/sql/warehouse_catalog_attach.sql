WITH stored AS (
    SELECT table_name FROM {{stored_user_lists}}
    UNION ALL SELECT table_name FROM {{stored_place_lists}}
    UNION ALL SELECT 'user_profiles' FROM user_profiles
    UNION ALL SELECT 'fct_visits' FROM fct_visits
)
SELECT table_name, list(column_name ORDER BY column_no) AS column_names,
    (SELECT count(*) FROM stored WHERE stored.table_name = described.table_name) AS row_count,
    CASE table_name
        WHEN 'fct_visits' THEN (SELECT count(DISTINCT (visit_year, visit_month, visit_day)) FROM fct_visits) ELSE 0
    END AS partition_count
FROM {{warehouse_init}} described
GROUP BY table_name
