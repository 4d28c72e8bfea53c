SELECT * REPLACE (
    year(visit_date)::INTEGER AS visit_year, month(visit_date)::INTEGER AS visit_month,
    day(visit_date)::INTEGER AS visit_day
)
FROM fct_visits
WHERE user_id IS NOT NULL AND place_id IS NOT NULL AND visit_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, place_id, visit_date
    ORDER BY inserted_at, visit_time NULLS LAST, sales_amount NULLS LAST, food_rating NULLS LAST,
        rest_rating NULLS LAST, service_rating NULLS LAST
) = 1
