WITH ranked AS (
    SELECT cuisine, date_trunc('month', visit_date)::DATE AS month_start, place_id, round(sum(bill), 2) AS total_sales,
        row_number() OVER (PARTITION BY cuisine, month_start ORDER BY total_sales DESC NULLS LAST, place_id) AS position
    FROM {{known_place_cuisines}} JOIN {{billed_visits}} USING (place_id)
    WHERE visit_date IS NOT NULL
    GROUP BY cuisine, month_start, place_id
)
SELECT this.cuisine, this.month_start, this.position::INTEGER AS sales_rank, this.place_id, this.total_sales,
    previous.position AS previous_rank
FROM ranked this
LEFT JOIN ranked previous ON previous.cuisine = this.cuisine AND previous.place_id = this.place_id
    AND previous.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.position <= 3
