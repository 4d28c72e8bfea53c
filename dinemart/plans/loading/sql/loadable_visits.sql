SELECT * FROM {{delivered_visits}} WHERE user_id IS NOT NULL AND place_id IS NOT NULL AND visit_date IS NOT NULL
