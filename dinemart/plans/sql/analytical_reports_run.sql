SELECT 'top_places' AS report, cuisine, place_id, NULL::VARCHAR AS user_id, total_sales AS figure
FROM {{top_places_per_cuisine}}
UNION ALL SELECT 'nth_place', cuisine, place_id, NULL, total_sales FROM {{nth_place_per_cuisine}}
UNION ALL SELECT 'visit_gaps', NULL, NULL, user_id, avg_hrs FROM {{avg_visit_gap_on_day}}
