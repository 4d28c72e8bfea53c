WITH judged AS (
    SELECT delivered_at, CASE
        WHEN user_id IS NULL OR place_id IS NULL OR visit_date IS NULL THEN 'quarantined'
        WHEN is_stored THEN 'stored'
        WHEN row_number() OVER (PARTITION BY user_id, place_id, visit_date ORDER BY delivered_at) > 1 THEN 'repeated'
        ELSE 'new'
    END AS fate
    FROM {{delivered_visits}}
    LEFT JOIN (SELECT DISTINCT user_id, place_id, visit_date, true AS is_stored FROM fct_visits)
        USING (user_id, place_id, visit_date)
)
SELECT delivered_at, doc_count, count(fate) AS sent_count,
    count(*) FILTER (fate = 'quarantined') AS quarantined_count,
    count(*) FILTER (fate = 'stored') AS stored_count,
    count(*) FILTER (fate = 'repeated') AS repeated_count,
    count(*) FILTER (fate = 'new') AS new_count
FROM (SELECT delivered_at, count(*) AS doc_count FROM user_details GROUP BY delivered_at)
LEFT JOIN judged USING (delivered_at)
GROUP BY delivered_at, doc_count
