WITH visits AS (
    SELECT cuisine, date_trunc('month', visit_date)::DATE AS month_start, place_id, bill, inserted_at
    FROM {{known_place_cuisines}} JOIN {{billed_visits}} USING (place_id)
    WHERE visit_date IS NOT NULL
), standing AS (
    SELECT cuisine, month_start, place_id, round(sum(bill), 2) AS sales,
        row_number() OVER (PARTITION BY cuisine, month_start ORDER BY sales DESC NULLS LAST, place_id) AS sales_rank
    FROM visits
    GROUP BY cuisine, month_start, place_id
), closing AS (
    SELECT cuisine, month_start, place_id, round(sum(bill), 2) AS sales,
        row_number() OVER (PARTITION BY cuisine, month_start ORDER BY sales DESC NULLS LAST, place_id) AS sales_rank
    FROM visits
    WHERE inserted_at < month_start + INTERVAL 1 MONTH
    GROUP BY cuisine, month_start, place_id
)
SELECT cuisine, month_start, sales_rank::INTEGER AS sales_rank, standing.place_id, standing.sales AS total_sales,
    closing.place_id AS closing_place_id, closing.sales AS closing_sales,
    standing.place_id IS DISTINCT FROM closing.place_id AS is_restated
FROM standing LEFT JOIN closing USING (cuisine, month_start, sales_rank)
WHERE sales_rank <= 3
