WITH descriptions AS (
    SELECT try_cast(regexp_extract(place_id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS place_id, delivered_at
    FROM place_details
)
SELECT doc_id, place_id, delivered_at, count(*) AS visit_count
FROM {{delivered_visits}} v
WHERE place_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM place_cuisines c WHERE c.place_id = v.place_id)
    AND NOT EXISTS (
        SELECT 1 FROM descriptions d
        WHERE d.place_id = v.place_id AND d.delivered_at <= v.delivered_at + INTERVAL 24 HOUR
    )
GROUP BY ALL
