WITH answers AS (
    SELECT user_id, CASE WHEN count(DISTINCT COLUMNS(* EXCLUDE user_id)) = 1 THEN min(COLUMNS(* EXCLUDE user_id)) END
    FROM (SELECT * EXCLUDE (weight, height, latitude, longitude) FROM user_profiles)
    GROUP BY user_id
)
SELECT v.* EXCLUDE (inserted_at, visit_year, visit_month, visit_day), answers.* EXCLUDE (user_id),
    array(
        SELECT DISTINCT cuisine FROM user_cuisines WHERE user_id = v.user_id AND cuisine <> 'unknown' ORDER BY 1
    ) AS fav_cuisine,
    array(
        SELECT DISTINCT payment_method FROM user_payment_methods
        WHERE user_id = v.user_id AND payment_method <> 'unknown' ORDER BY 1
    ) AS user_payment_methods,
    array(
        SELECT DISTINCT cuisine FROM place_cuisines WHERE place_id = v.place_id AND cuisine <> 'unknown' ORDER BY 1
    ) AS served_cuisines,
    array(
        SELECT DISTINCT payment_method FROM place_payment_methods
        WHERE place_id = v.place_id AND payment_method <> 'unknown' ORDER BY 1
    ) AS accepted_payments,
    array(
        SELECT DISTINCT parking_type FROM place_parking
        WHERE place_id = v.place_id AND parking_type <> 'unknown' ORDER BY 1
    ) AS parking_types
FROM fct_visits v LEFT JOIN answers ON v.user_id = answers.user_id
