WITH shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY place_id) AS share FROM {{known_place_cuisines}})
SELECT date_trunc('month', visit_date)::DATE AS month_start, coalesce(cuisine, 'unknown') AS cuisine,
    fsum(coalesce(share, 1)) AS allocated_visits, coalesce(fsum(coalesce(share, 1) * bill), 0) AS allocated_sales
FROM {{billed_visits}} LEFT JOIN shares USING (place_id)
WHERE visit_date IS NOT NULL
GROUP BY ALL
