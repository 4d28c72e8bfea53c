WITH rated AS (
    SELECT place_id, count(*) FILTER (rest_rating BETWEEN 1 AND 5) AS rating_count,
        sum(rest_rating) FILTER (rest_rating BETWEEN 1 AND 5) / rating_count AS avg_rest,
        avg(food_rating) FILTER (food_rating BETWEEN 1 AND 5) AS avg_food,
        avg(service_rating) FILTER (service_rating BETWEEN 1 AND 5) AS avg_service
    FROM fct_visits
    GROUP BY place_id
)
SELECT cuisine,
    (row_number() OVER (PARTITION BY cuisine ORDER BY avg_rest DESC, rating_count DESC, place_id))::INTEGER
        AS rating_rank,
    rated.*
FROM rated JOIN {{known_place_cuisines}} USING (place_id)
WHERE rating_count >= 10
QUALIFY rating_rank <= 3
