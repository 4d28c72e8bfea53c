WITH gaps AS (
    SELECT *, epoch(date_trunc('second', visit_time)) AS second,
        lead(second) OVER (PARTITION BY visit_year, visit_month, visit_day, user_id ORDER BY visit_time) - second AS gap
    FROM fct_visits
    WHERE visit_year IS NOT NULL AND visit_month IS NOT NULL AND visit_day IS NOT NULL
)
SELECT visit_year, visit_month, visit_day, user_id, count(*) AS visit_count,
    CASE WHEN count(*) = 1 THEN -9994 ELSE avg(gap) / 3600 END AS avg_hrs
FROM gaps
GROUP BY ALL
