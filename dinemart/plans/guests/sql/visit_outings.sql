WITH stops AS (
    SELECT *, coalesce(visit_time > lag(visit_time) OVER in_order + INTERVAL 3 HOUR, true) AS opens
    FROM {{billed_visits}}
    WHERE user_id IS NOT NULL AND place_id IS NOT NULL AND visit_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY visit_time)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY visit_time))::INTEGER AS outing_no FROM stops
)
SELECT user_id, outing_no, min(visit_time) AS started_at, max(visit_time) AS ended_at, count(*) AS stop_count,
    list(place_id ORDER BY visit_time, place_id) AS route, round(sum(bill), 2) AS total_sales
FROM numbered
GROUP BY user_id, outing_no
