WITH guests AS (
    SELECT user_id, (max(max(visit_date)) OVER () - max(visit_date))::INTEGER AS recency_days, count(*) AS visit_count,
        coalesce(round(sum(bill), 2), 0) AS total_sales
    FROM {{billed_visits}}
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM guests
