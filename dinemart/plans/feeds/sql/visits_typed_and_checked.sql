SELECT * EXCLUDE (delivered_at),
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN place_id IS NULL THEN 'bad_place'
        WHEN visit_date IS NULL THEN 'bad_date' ELSE 'ok'
    END AS verdict
FROM {{delivered_visits}}
