WITH lists AS (
    SELECT place_id,
        list_sort(list(DISTINCT known) FILTER (table_name = 'place_cuisines' AND known IS NOT NULL)) AS cuisines,
        list_sort(list(DISTINCT known) FILTER (table_name = 'place_payment_methods' AND known IS NOT NULL)) AS methods,
        list_sort(list(DISTINCT known) FILTER (table_name = 'place_parking' AND known IS NOT NULL)) AS parking
    FROM (SELECT *, nullif(attr_value, 'unknown') AS known FROM {{stored_place_lists}})
    GROUP BY place_id
), figures AS (
    SELECT place_id, count(*) AS visits, count(DISTINCT user_id) AS guests, round(sum(bill), 2) AS total_sales,
        avg(rest_rating) FILTER (rest_rating BETWEEN 1 AND 5) AS avg_rating, max(visit_date) AS last_visit_date
    FROM {{billed_visits}}
    GROUP BY place_id
)
SELECT place_id, coalesce(cuisines, []) AS cuisines, coalesce(methods, []) AS payment_methods,
    coalesce(parking, []) AS parking_types, coalesce(visits, 0) AS visit_count, coalesce(guests, 0) AS guest_count,
    total_sales, avg_rating, last_visit_date
FROM lists FULL JOIN figures USING (place_id)
WHERE place_id IS NOT NULL
