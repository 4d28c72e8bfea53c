-- The list rows that the landed user documents give.
WITH lists AS (
    SELECT 'user_payment_methods' AS table_name, user_id, delivered_at, user_payment_methods AS elements
    FROM user_details
    UNION ALL SELECT 'user_cuisines', user_id, delivered_at, fav_cuisine FROM user_details
)
SELECT table_name, user_id, lower(replace(unnest(coalesce(elements, ['unknown'])), '-', '_')) AS attr_value,
    delivered_at
FROM lists
WHERE user_id IS NOT NULL
