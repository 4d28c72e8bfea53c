WITH places AS (
    SELECT place_id, round(sum(bill), 2) AS total_sales
    FROM {{billed_visits}}
    WHERE place_id IS NOT NULL
    GROUP BY place_id
    HAVING total_sales > 0
)
SELECT *, row_number() OVER best_first AS sales_rank, round(sum(total_sales) OVER best_first, 2) AS running_sales,
    running_sales / round(sum(total_sales) OVER (), 2) AS running_share
FROM places
WINDOW best_first AS (ORDER BY total_sales DESC, place_id)
