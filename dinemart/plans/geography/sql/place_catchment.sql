WITH guests AS (SELECT * FROM {{guests_of_places}} JOIN {{homes}} USING (user_id)),
centres AS (
    SELECT place_id, count(*) AS guest_count, median(latitude) AS centre_lat, median(longitude) AS centre_lon
    FROM guests
    GROUP BY place_id
    HAVING count(*) >= 5
)
SELECT centres.*, median(2 * 6371 * asin(sqrt(least(1,
    sin(radians(centre_lat - latitude) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(centre_lat)) * sin(radians(centre_lon - longitude) / 2) ** 2
)))) AS median_km
FROM guests JOIN centres USING (place_id)
GROUP BY ALL
