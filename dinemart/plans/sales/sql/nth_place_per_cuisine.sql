SELECT cuisine, place_id, total_sales FROM {{cuisine_place_sales}} WHERE sales_rank = 3
