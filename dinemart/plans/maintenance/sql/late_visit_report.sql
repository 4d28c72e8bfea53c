WITH delays AS (
    SELECT *, (epoch_us(inserted_at) - epoch_us(visit_time)) / 3.6e9 AS hours
    FROM {{billed_visits}}
    WHERE visit_date IS NOT NULL AND visit_time IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY visit_date ORDER BY hours)
        >= 95 * count(*) OVER (PARTITION BY visit_date) AS reaches_95
    FROM delays
)
SELECT visit_date, count(*) AS visit_count, count(*) FILTER (hours > 24) AS late_count,
    coalesce(round(sum(bill) FILTER (hours > 24), 2), 0) AS late_sales, count(DISTINCT inserted_at) AS load_count,
    min(hours) FILTER (reaches_95) AS p95_delay_hours, max(hours) AS max_delay_hours
FROM ranked
GROUP BY visit_date
