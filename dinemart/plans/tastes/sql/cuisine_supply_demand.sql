WITH tried AS (
    SELECT DISTINCT user_id, cuisine, true AS has_tried
    FROM {{guests_of_places}} JOIN {{known_place_cuisines}} USING (place_id)
), demand AS (
    SELECT cuisine, count(*) AS fans, count(has_tried) AS served
    FROM {{known_user_cuisines}} LEFT JOIN tried USING (user_id, cuisine)
    GROUP BY cuisine
), supply AS (
    SELECT cuisine, count(*) AS places FROM {{known_place_cuisines}} GROUP BY cuisine
)
SELECT cuisine, coalesce(fans, 0) AS fan_count, coalesce(places, 0) AS place_count,
    coalesce(served, 0) AS served_fan_count, coalesce(fans, 0) / places AS fans_per_place
FROM demand FULL JOIN supply USING (cuisine)
