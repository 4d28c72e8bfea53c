WITH lists AS (
    SELECT user_id,
        list_sort(list(DISTINCT attr_value) FILTER (table_name = 'user_cuisines' AND attr_value <> 'unknown')) AS liked,
        list_sort(list(DISTINCT attr_value) FILTER (table_name <> 'user_cuisines' AND attr_value <> 'unknown')) AS held
    FROM {{stored_user_lists}}
    GROUP BY user_id
), histories AS (
    SELECT user_id,
        list(
            {visit_date: visit_date, place_id: place_id, rest_rating: rest_rating, sales_amount: bill}
            ORDER BY visit_date, place_id, rest_rating NULLS FIRST, bill NULLS FIRST
        ) FILTER (place_id IS NOT NULL AND visit_date IS NOT NULL) AS visits
    FROM {{billed_visits}}
    GROUP BY user_id
)
SELECT user_id, coalesce(liked, []) AS fav_cuisine, coalesce(held, []) AS user_payment_methods,
    coalesce(visits, []) AS visits
FROM lists FULL JOIN histories USING (user_id)
WHERE user_id IS NOT NULL
