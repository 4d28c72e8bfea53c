WITH visits AS (
    SELECT *, min(visit_time) OVER (PARTITION BY user_id, place_id, visit_date) AS kept_time
    FROM {{loadable_visits}}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, place_id, visit_date, date_trunc('second', visit_time)
        ORDER BY visit_time, doc_id, visit_no
    ) = 1
)
SELECT user_id, place_id, visit_date, kept_time, max(visit_time) AS last_time, count(*) AS return_count,
    round(sum(sales_amount), 2) AS lost_sales
FROM visits
WHERE visit_time > kept_time
GROUP BY user_id, place_id, visit_date, kept_time
