WITH gaps AS (
    SELECT *, epoch(date_trunc('second', visit_time)) AS second,
        lead(second) OVER (PARTITION BY user_id, visit_date ORDER BY visit_time) - second AS gap
    FROM fct_visits
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL AND visit_time IS NOT NULL
)
SELECT user_id, visit_date, count(*) AS visit_count,
    CASE WHEN count(*) = 1 THEN -9994 ELSE avg(gap) / 3600 END AS avg_hrs
FROM gaps
GROUP BY ALL
