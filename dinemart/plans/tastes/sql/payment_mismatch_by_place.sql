WITH held AS (SELECT DISTINCT * FROM user_payment_methods WHERE payment_method <> 'unknown'),
accepted AS (SELECT DISTINCT * FROM place_payment_methods WHERE payment_method <> 'unknown'),
guests AS (
    SELECT * FROM {{guests_of_places}}
    WHERE user_id IN (SELECT user_id FROM held) AND place_id IN (SELECT place_id FROM accepted)
), mismatched AS (
    SELECT user_id, place_id FROM guests
    EXCEPT SELECT user_id, place_id FROM guests JOIN held USING (user_id) JOIN accepted USING (place_id, payment_method)
), best AS (
    SELECT place_id, payment_method, count(*) AS holders
    FROM mismatched JOIN held USING (user_id)
    GROUP BY place_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY holders DESC, payment_method) = 1
)
SELECT place_id, count(*) AS guest_count, count(is_mismatched) AS mismatch_count, payment_method AS best_method,
    coalesce(holders, 0) AS best_method_guests
FROM guests
LEFT JOIN (SELECT *, true AS is_mismatched FROM mismatched) USING (user_id, place_id)
LEFT JOIN best USING (place_id)
GROUP BY place_id, payment_method, holders
