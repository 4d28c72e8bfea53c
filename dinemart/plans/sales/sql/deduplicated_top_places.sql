WITH totals AS (
    SELECT cuisine, place_id, round(sum(sales_amount) FILTER (isfinite(sales_amount)), 2) AS total_sales
    FROM {{known_place_cuisines}} JOIN {{fact_partition_repair}} USING (place_id)
    GROUP BY cuisine, place_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY total_sales DESC NULLS LAST, place_id) AS sales_rank
    FROM totals
)
SELECT cuisine, sales_rank::INTEGER AS sales_rank, ranked.place_id, ranked.total_sales,
    published.place_id AS published_place_id, published.total_sales AS published_sales,
    ranked.place_id <> published.place_id AS is_displaced
FROM ranked JOIN {{cuisine_place_sales}} published USING (cuisine, sales_rank)
WHERE sales_rank <= 3
