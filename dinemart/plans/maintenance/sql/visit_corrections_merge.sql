WITH latest AS (
    SELECT user_id, place_id, visit_date, sales_amount AS new_amount
    FROM {{loadable_visits}}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, place_id, visit_date ORDER BY delivered_at DESC, doc_id DESC, visit_no DESC
    ) = 1
)
SELECT user_id, place_id, visit_date, coalesce(new_amount, sales_amount) AS sales_amount,
    CASE WHEN new_amount IS NOT NULL AND new_amount IS DISTINCT FROM fct_visits.sales_amount THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM fct_visits LEFT JOIN latest USING (user_id, place_id, visit_date)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN fct_visits USING (user_id, place_id, visit_date)
