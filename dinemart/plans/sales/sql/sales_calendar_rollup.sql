WITH visits AS (
    SELECT *, date_trunc('month', visit_date)::DATE AS month, date_trunc('year', visit_date)::DATE AS year
    FROM {{billed_visits}}
    WHERE visit_date IS NOT NULL
)
SELECT CASE WHEN visit_date IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
        WHEN year IS NOT NULL THEN 'year' ELSE 'all'
    END AS period_kind,
    coalesce(visit_date, month, year) AS period_start, count(*) AS visit_count, count(DISTINCT user_id) AS guest_count,
    count(DISTINCT place_id) AS place_count, round(sum(bill), 2) AS total_sales
FROM visits
GROUP BY ROLLUP (year, month, visit_date)
