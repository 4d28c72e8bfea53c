WITH matches AS (
    SELECT DISTINCT user_id, place_id, true AS is_match
    FROM {{guests_of_places}} JOIN {{known_user_cuisines}} USING (user_id)
    JOIN {{known_place_cuisines}} USING (place_id, cuisine)
)
SELECT user_id, count(*) AS visit_count, count(is_match) AS match_count, count(is_match) / count(*) AS match_share,
    avg(rest_rating) FILTER (is_match AND rest_rating BETWEEN 1 AND 5) AS avg_rating_match,
    avg(rest_rating) FILTER (is_match IS NULL AND rest_rating BETWEEN 1 AND 5) AS avg_rating_other
FROM fct_visits LEFT JOIN matches USING (user_id, place_id)
WHERE user_id IN (SELECT user_id FROM {{known_user_cuisines}})
    AND place_id IN (SELECT place_id FROM {{known_place_cuisines}})
GROUP BY user_id
