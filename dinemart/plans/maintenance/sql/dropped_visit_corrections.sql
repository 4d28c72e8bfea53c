WITH delivered AS (
    SELECT * FROM {{loadable_visits}}
    WHERE sales_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, place_id, visit_date ORDER BY delivered_at DESC, doc_id DESC, visit_no DESC
    ) = 1
), first_stored AS (
    SELECT * FROM {{billed_visits}}
    QUALIFY inserted_at = min(inserted_at) OVER (PARTITION BY user_id, place_id, visit_date)
), stored AS (
    SELECT user_id, place_id, visit_date, min(bill) AS stored_amount FROM first_stored GROUP BY ALL
)
SELECT user_id, place_id, visit_date, doc_id, stored_amount, sales_amount AS feed_amount
FROM delivered JOIN stored USING (user_id, place_id, visit_date)
WHERE stored_amount IS NULL OR round(stored_amount, 2) <> round(sales_amount, 2)
