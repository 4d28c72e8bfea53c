WITH days AS (
    SELECT place_id, visit_date AS sales_date, count(*) AS visits, sum(bill) AS sales
    FROM {{billed_visits}}
    WHERE place_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT place_id, unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM days
    GROUP BY place_id
)
SELECT place_id, sales_date, coalesce(visits, 0) AS visit_count, round(coalesce(sales, 0), 2) AS day_sales,
    round(coalesce(sum(sales) OVER (in_order ROWS 6 PRECEDING), 0), 2) AS sales_7d,
    round(coalesce(sum(sales) OVER (in_order ROWS 27 PRECEDING), 0), 2) AS sales_28d
FROM calendar LEFT JOIN days USING (place_id, sales_date)
WINDOW in_order AS (PARTITION BY place_id ORDER BY sales_date)
