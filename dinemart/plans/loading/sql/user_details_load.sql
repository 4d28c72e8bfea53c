WITH delivered AS (
    SELECT table_name, id AS user_id FROM {{pending_list_rows}} WHERE table_name LIKE 'user%'
    UNION ALL SELECT 'user_profiles', user_id FROM {{pending_lines}} WHERE verdict = 'accepted' AND feed = 'users'
), stored AS (
    SELECT table_name, user_id FROM {{stored_user_lists}}
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
), afterwards AS (
    SELECT * FROM stored ANTI JOIN delivered USING (table_name, user_id)
    UNION ALL SELECT * FROM delivered
    UNION ALL SELECT 'fct_visits', user_id FROM fct_visits
    UNION ALL SELECT 'fct_visits', user_id FROM {{pending_new_visits}}
)
SELECT user_id,
    count(*) FILTER (table_name = 'user_profiles') AS profile_rows,
    count(*) FILTER (table_name = 'user_payment_methods') AS payment_rows,
    count(*) FILTER (table_name = 'user_cuisines') AS cuisine_rows,
    count(*) FILTER (table_name = 'fct_visits') AS visit_rows
FROM afterwards
WHERE user_id IS NOT NULL
GROUP BY user_id
