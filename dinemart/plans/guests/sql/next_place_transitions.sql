WITH stops AS (
    SELECT DISTINCT user_id, visit_date, visit_time, place_id
    FROM fct_visits
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL AND visit_time IS NOT NULL AND place_id IS NOT NULL
), steps AS (
    SELECT place_id AS from_place_id, lead(place_id) OVER in_order AS to_place_id,
        epoch(date_trunc('second', lead(visit_time) OVER in_order)) - epoch(date_trunc('second', visit_time)) AS gap
    FROM stops
    WINDOW in_order AS (PARTITION BY user_id, visit_date ORDER BY visit_time, place_id)
)
SELECT from_place_id, to_place_id, count(*) AS move_count, avg(gap) / 3600 AS avg_gap_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY from_place_id) AS move_share
FROM steps
WHERE from_place_id <> to_place_id
GROUP BY from_place_id, to_place_id
