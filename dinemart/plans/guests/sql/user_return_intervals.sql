WITH days AS (
    SELECT *, visit_date - lag(visit_date) OVER in_order AS gap,
        visit_date - (row_number() OVER in_order)::INTEGER AS streak
    FROM (SELECT DISTINCT user_id, visit_date FROM fct_visits WHERE user_id IS NOT NULL AND visit_date IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY visit_date)
)
SELECT user_id, count(*) AS active_days, min(visit_date) AS first_date, max(visit_date) AS last_date,
    median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
    max(streak_days)::INTEGER AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, streak) AS streak_days FROM days)
GROUP BY user_id
