SELECT DISTINCT user_id, place_id FROM fct_visits WHERE user_id IS NOT NULL AND place_id IS NOT NULL
