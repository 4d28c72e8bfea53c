WITH visits AS (
    SELECT * FROM {{loadable_visits}}
    QUALIFY row_number() OVER (PARTITION BY user_id, place_id, visit_date ORDER BY visit_time, doc_id, visit_no) = 1
)
SELECT attr_value AS cuisine, place_id, round(sum(sales_amount), 2) AS total_sales
FROM {{delivered_place_lists}} lists JOIN visits USING (place_id)
WHERE table_name = 'place_cuisines' AND attr_value <> 'unknown'
GROUP BY attr_value, place_id
QUALIFY row_number() OVER (PARTITION BY attr_value ORDER BY total_sales DESC NULLS LAST, place_id) <= 3
