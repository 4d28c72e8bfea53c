SELECT object_key, feed, count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) FILTER (verdict NOT IN ('accepted', 'blank')) AS quarantined_count,
    count(*) FILTER (verdict = 'blank') AS blank_count
FROM {{pending_lines}}
GROUP BY object_key, feed
