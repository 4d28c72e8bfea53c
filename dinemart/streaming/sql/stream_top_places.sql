SELECT cuisine, sales_rank::INTEGER AS sales_rank, place_id, total_sales FROM {{cuisine_place_sales}}
WHERE sales_rank <= 3
