WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week, max(week) OVER () AS latest_week
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', visit_date)::DATE AS week
        FROM fct_visits
        WHERE user_id IS NOT NULL AND visit_date IS NOT NULL
    )
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
        unnest(generate_series(0, (max(latest_week) - cohort_week) // 7))::INTEGER AS weeks_later
    FROM weeks
    GROUP BY cohort_week
)
SELECT grid.cohort_week, weeks_later, cohort_size, count(user_id) AS active_users,
    count(user_id) / cohort_size AS retention
FROM grid LEFT JOIN weeks ON weeks.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_size
