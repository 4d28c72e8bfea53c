WITH totals AS (
    SELECT cuisine, place_id, count(*) AS visit_count, round(sum(bill), 2) AS total_sales
    FROM place_cuisines JOIN {{billed_visits}} USING (place_id)
    WHERE cuisine <> 'unknown'
    GROUP BY cuisine, place_id
)
SELECT *, row_number() OVER best_first AS sales_rank,
    round(first_value(total_sales) OVER best_first - total_sales, 2) AS behind_leader
FROM totals
WINDOW best_first AS (PARTITION BY cuisine ORDER BY total_sales DESC NULLS LAST, place_id)
