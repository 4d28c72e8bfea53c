WITH visited AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS places FROM {{guests_of_places}} QUALIFY places >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_places,
    count(*) / (a.places + b.places - count(*)) AS jaccard
FROM visited a JOIN visited b ON a.place_id = b.place_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.places, b.places
HAVING jaccard >= 0.5
