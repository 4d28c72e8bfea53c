-- Each element of the landed documents' visit lists, typed.
WITH elements AS (
    SELECT doc_id, delivered_at, user_id, generate_subscripts(place_interaction_details, 1) AS visit_no,
        unnest(place_interaction_details) AS v
    FROM user_details
), matched AS (
    SELECT *,
        regexp_extract(
            v.visit_date,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
        ) AS t,
        try_cast(regexp_extract(v.sales_amount, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS amount
    FROM elements
)
SELECT doc_id, delivered_at, visit_no::INTEGER AS visit_no, user_id,
    try_cast(regexp_extract(v.place_id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS place_id,
    try_cast(regexp_extract(v.food_rating, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS food_rating,
    try_cast(regexp_extract(v.rest_rating, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS rest_rating,
    try_cast(regexp_extract(v.service_rating, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS service_rating,
    CASE WHEN isfinite(amount) THEN amount END AS sales_amount,
    CASE WHEN t.day >= '0001' THEN try_cast(t.day AS DATE) END AS visit_date,
    CASE WHEN t.day >= '0001' THEN
        try_cast(trim(t.day || ' ' || t.clock || t.fraction) AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(t.sign || t.hours AS INTEGER) * 60 + try_cast(t.sign || t.minutes AS INTEGER), 0
        ))
    END AS visit_time
FROM matched
