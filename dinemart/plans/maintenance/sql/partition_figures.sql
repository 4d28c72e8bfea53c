SELECT visit_year, visit_month, visit_day, count(*) AS row_count, count(DISTINCT inserted_at) AS load_count,
    round(sum(bill), 2) AS total_sales
FROM {{billed_visits}}
GROUP BY ALL
