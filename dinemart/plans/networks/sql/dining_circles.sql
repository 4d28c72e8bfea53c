WITH RECURSIVE seats AS (
    SELECT DISTINCT user_id, place_id, visit_date, date_trunc('second', visit_time) AS second FROM fct_visits
), companions AS (
    SELECT a.user_id, b.user_id AS companion_id
    FROM seats a JOIN seats b USING (place_id, visit_date, second)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(DISTINCT visit_date) >= 3
), reachable AS (
    SELECT user_id, user_id AS other_id FROM companions
    UNION
    SELECT reachable.user_id, companion_id FROM reachable JOIN companions ON companions.user_id = other_id
)
SELECT user_id, min(other_id) AS circle_id, count(*) AS circle_size, companion_count
FROM reachable JOIN (SELECT user_id, count(*) AS companion_count FROM companions GROUP BY user_id) USING (user_id)
GROUP BY user_id, companion_count
