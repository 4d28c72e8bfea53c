WITH residents AS (
    SELECT * FROM {{homes}}
    LEFT JOIN (SELECT user_id, list(cuisine) AS favourites
    FROM {{known_user_cuisines}} GROUP BY user_id) USING (user_id)
)
SELECT a.user_id, count(*) - 1 AS neighbour_count,
    count(*) FILTER (a.user_id <> b.user_id AND list_has_any(a.favourites, b.favourites)) AS like_minded_count
FROM residents a JOIN residents b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE 2 * 6371 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
))) <= 1
GROUP BY a.user_id
