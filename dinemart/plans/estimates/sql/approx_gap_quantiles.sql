WITH gaps AS (
    SELECT visit_date, epoch(date_trunc('second', visit_time)) AS second,
        (second - lag(second) OVER (PARTITION BY user_id, visit_date ORDER BY visit_time)) / 3600 AS hours
    FROM fct_visits
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL AND visit_time IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY visit_date ORDER BY hours) AS up_to,
        count(*) OVER (PARTITION BY visit_date) AS gap_count
    FROM gaps
    WHERE hours IS NOT NULL
)
SELECT visit_date, gap_count, min(hours) FILTER (100 * up_to >= 10 * gap_count) AS p10_hours,
    min(hours) FILTER (100 * up_to >= 50 * gap_count) AS p50_hours,
    min(hours) FILTER (100 * up_to >= 90 * gap_count) AS p90_hours
FROM ranked
GROUP BY visit_date, gap_count
