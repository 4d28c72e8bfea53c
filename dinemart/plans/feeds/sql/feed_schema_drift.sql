WITH documents AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_lines FROM {{pending_lines}} WHERE document IS NOT NULL
), fields AS (
    SELECT feed, feed_lines, modified_at, entry.key AS field_name,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
        END AS json_type
    FROM documents, json_each(document) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY object_key, line_no, entry.key)
)
SELECT feed, field_name, json_type, count(*) AS line_count, count(*) / feed_lines AS line_share,
    min(modified_at) AS first_seen,
    CASE feed
        WHEN 'places' THEN field_name IN ('placeId', 'acceptedPayments', 'servedCuisines', 'parkingType')
        ELSE field_name IN (
            'userId', 'userPaymentMethods', 'favCuisine', 'placeInteractionDetails', 'activity', 'ambience',
            'budget', 'dress_preference', 'drink_level', 'hijos', 'interest', 'marital_status', 'personality',
            'religion', 'smoker', 'transport', 'birth_year', 'weight', 'height', 'latitude', 'longitude'
        )
    END AS is_declared
FROM fields
GROUP BY feed, feed_lines, field_name, json_type
