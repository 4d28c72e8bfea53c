WITH visits AS (
    SELECT date_trunc('month', visit_date)::DATE AS month_start, bill,
        CASE
            WHEN place_id IS NULL THEN 'no_place'
            WHEN place_id IN (SELECT place_id FROM {{known_place_cuisines}}) THEN 'ranked'
            WHEN place_id IN (SELECT place_id FROM place_cuisines) THEN 'unknown_cuisine'
            ELSE 'unlisted_place'
        END AS coverage
    FROM {{billed_visits}}
)
SELECT month_start, coverage, count(*) AS visit_count, coalesce(round(sum(bill), 2), 0) AS total_sales,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS visit_share
FROM visits
GROUP BY month_start, coverage
