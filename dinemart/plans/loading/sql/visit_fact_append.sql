SELECT user_id, place_id, food_rating, rest_rating, service_rating, sales_amount, visit_date, visit_time,
    TIMESTAMP '2020-06-08 02:00:00' AS inserted_at,
    year(visit_date)::INTEGER AS visit_year, month(visit_date)::INTEGER AS visit_month,
    day(visit_date)::INTEGER AS visit_day
FROM {{loadable_visits}} delivered ANTI JOIN fct_visits USING (user_id, place_id, visit_date)
QUALIFY row_number() OVER (PARTITION BY user_id, place_id, visit_date ORDER BY visit_time, doc_id, visit_no) = 1
