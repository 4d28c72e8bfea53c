SELECT user_id, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM (
    SELECT DISTINCT user_id, latitude, longitude
    FROM user_profiles
    WHERE user_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
QUALIFY count(*) OVER (PARTITION BY user_id) = 1
