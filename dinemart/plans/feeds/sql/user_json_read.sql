-- Bare numbers are put in quotes first, so that they keep the text they were written with.
WITH documents AS (
    SELECT object_key, line_no,
        regexp_replace(line_text, '(":\s*)(-?\d[\d.eE+-]*)(\s*[,}])', '\1"\2"\3', 'g')::JSON AS d
    FROM {{pending_lines}}
    WHERE feed = 'users' AND verdict IN ('accepted', 'bad_key')
)
SELECT object_key, line_no, d ->> 'userId' AS user_id,
    d ->> 'activity' AS activity, d ->> 'ambience' AS ambience, d ->> 'budget' AS budget,
    d ->> 'dress_preference' AS dress_preference, d ->> 'drink_level' AS drink_level, d ->> 'hijos' AS hijos,
    d ->> 'interest' AS interest, d ->> 'marital_status' AS marital_status, d ->> 'personality' AS personality,
    d ->> 'religion' AS religion, d ->> 'smoker' AS smoker, d ->> 'transport' AS transport,
    d ->> 'birth_year' AS birth_year, d ->> 'weight' AS weight, d ->> 'height' AS height,
    d ->> 'latitude' AS latitude, d ->> 'longitude' AS longitude,
    from_json(d -> 'userPaymentMethods', '["VARCHAR"]') AS user_payment_methods,
    from_json(d -> 'favCuisine', '["VARCHAR"]') AS fav_cuisine,
    list_transform(
        from_json(d -> 'placeInteractionDetails', '["JSON"]'),
        lambda v: CASE WHEN json_type(v) = 'OBJECT' THEN {
            place_id: v ->> 'placeID', food_rating: v ->> 'foodRating', rest_rating: v ->> 'restRating',
            service_rating: v ->> 'serviceRating', sales_amount: v ->> 'salesAmount', visit_date: v ->> 'visitDate'
        } END
    ) AS place_interaction_details
FROM documents
