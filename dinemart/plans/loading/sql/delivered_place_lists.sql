-- The list rows that the landed place documents give.
WITH places AS (
    SELECT *, try_cast(regexp_extract(place_id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS id FROM place_details
), lists AS (
    SELECT 'place_payment_methods' AS table_name, id, delivered_at, accepted_payments AS elements FROM places
    UNION ALL SELECT 'place_cuisines', id, delivered_at, served_cuisines FROM places
    UNION ALL SELECT 'place_parking', id, delivered_at, parking_type FROM places
)
SELECT table_name, id AS place_id, lower(replace(unnest(coalesce(elements, ['unknown'])), '-', '_')) AS attr_value,
    delivered_at
FROM lists
WHERE id IS NOT NULL
