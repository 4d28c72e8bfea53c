WITH totals AS (
    SELECT place_id, round(sum(bill), 2) AS total_sales FROM {{billed_visits}} GROUP BY place_id HAVING count(bill) > 0
), candidates AS (
    SELECT user_id, place_id FROM {{known_user_cuisines}} JOIN {{known_place_cuisines}} USING (cuisine)
    EXCEPT SELECT user_id, place_id FROM fct_visits
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY total_sales DESC, place_id))::INTEGER AS suggestion_rank,
    place_id, total_sales
FROM candidates JOIN totals USING (place_id)
QUALIFY suggestion_rank <= 3
