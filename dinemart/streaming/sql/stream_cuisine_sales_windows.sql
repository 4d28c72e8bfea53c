SELECT time_bucket(INTERVAL 2 HOUR, visit_time) AS window_start, coalesce(cuisine, 'unknown') AS cuisine,
    count(*) AS visit_count, round(sum(bill), 2) AS total_sales
FROM {{billed_visits}} LEFT JOIN {{known_place_cuisines}} USING (place_id)
WHERE visit_time IS NOT NULL
GROUP BY ALL
