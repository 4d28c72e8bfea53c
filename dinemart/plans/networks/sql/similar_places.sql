WITH visited AS (SELECT *, count(*) OVER (PARTITION BY place_id) AS guests FROM {{guests_of_places}}),
pairs AS (
    SELECT a.place_id, b.place_id AS similar_place_id, count(*) AS shared_guests,
        count(*) / (a.guests + b.guests - count(*)) AS jaccard
    FROM visited a JOIN visited b ON a.user_id = b.user_id AND a.place_id <> b.place_id
    GROUP BY a.place_id, b.place_id, a.guests, b.guests
    HAVING count(*) >= 2
)
SELECT place_id,
    (row_number() OVER (PARTITION BY place_id ORDER BY jaccard DESC, similar_place_id))::INTEGER AS similarity_rank,
    similar_place_id, shared_guests, jaccard
FROM pairs
QUALIFY similarity_rank <= 5
