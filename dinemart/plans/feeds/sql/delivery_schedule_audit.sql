WITH deliveries AS (
    SELECT feed, time_bucket(INTERVAL 2 HOUR, delivered_at) AS slot_start, count(*) AS documents
    FROM (
        SELECT 'users' AS feed, delivered_at FROM user_details
        UNION ALL SELECT 'places', delivered_at FROM place_details
    )
    GROUP BY ALL
), schedule AS (
    SELECT unnest(['users', 'places']) AS feed, slot_start
    FROM (
        SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 2 HOUR)) AS slot_start FROM deliveries
    )
)
SELECT feed, slot_start, coalesce(documents, 0) AS doc_count, CASE
    WHEN documents IS NULL THEN 'missed'
    WHEN documents < median(documents) OVER (PARTITION BY feed) / 2 THEN 'thin'
    ELSE 'ok'
END AS status
FROM schedule LEFT JOIN deliveries USING (feed, slot_start)
