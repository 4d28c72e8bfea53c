SELECT user_id, place_id, visit_date, visit_time, sales_amount
FROM {{loadable_visits}} delivered ANTI JOIN fct_visits USING (user_id, place_id, visit_date)
QUALIFY row_number() OVER (
    PARTITION BY user_id, place_id, visit_date ORDER BY delivered_at, visit_time, doc_id, visit_no
) = 1
