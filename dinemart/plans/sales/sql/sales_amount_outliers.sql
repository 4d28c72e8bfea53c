WITH bills AS (
    SELECT *, round(sales_amount * 100) AS cents FROM fct_visits WHERE place_id IS NOT NULL AND isfinite(sales_amount)
), medians AS (
    SELECT place_id, median(cents) AS usual FROM bills GROUP BY place_id HAVING count(*) >= 20
), spreads AS (
    SELECT place_id, usual, median(abs(cents - usual)) AS spread FROM bills JOIN medians USING (place_id) GROUP BY ALL
)
SELECT place_id, user_id, visit_date, sales_amount, usual / 100 AS place_median, spread / 100 AS place_mad
FROM bills JOIN spreads USING (place_id)
WHERE spread > 0 AND abs(cents - usual) > 10 * spread
