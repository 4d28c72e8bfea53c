-- The keys of the valid visits in the accepted pending lines that are not stored yet.
WITH elements AS (
    SELECT user_id, unnest(from_json(document -> 'placeInteractionDetails', '["JSON"]')) AS v
    FROM {{pending_lines}}
    WHERE verdict = 'accepted' AND feed = 'users'
), typed AS (
    SELECT user_id,
        try_cast(regexp_extract(v ->> 'placeID', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS place_id,
        try_cast(regexp_extract(
            v ->> 'visitDate',
            '^(\d{4}-\d\d-\d\d)([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$', 1
        ) AS DATE) AS visit_date
    FROM elements
)
SELECT * FROM typed WHERE place_id IS NOT NULL AND visit_date >= DATE '0001-01-01'
EXCEPT SELECT user_id, place_id, visit_date FROM fct_visits
