SELECT floor(latitude * 10)::INTEGER AS cell_lat, floor(longitude * 10)::INTEGER AS cell_lon,
    count(DISTINCT homes.user_id) AS resident_count, count(DISTINCT visits.user_id) AS guest_count,
    count(visits.user_id) AS visit_count, coalesce(round(sum(bill), 2), 0) AS total_sales
FROM {{homes}} homes LEFT JOIN {{billed_visits}} visits ON visits.user_id = homes.user_id
GROUP BY ALL
