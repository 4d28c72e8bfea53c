SELECT visit_year, visit_month, visit_day,
    count(*) FILTER (faulty) AS rows_withdrawn, count(*) FILTER (NOT faulty) AS rows_after,
    round(sum(bill) FILTER (faulty), 2) AS sales_withdrawn, round(sum(bill) FILTER (NOT faulty), 2) AS sales_after,
    bool_or(faulty) AS files_changed
FROM (SELECT *, inserted_at >= '2020-05-11' AND inserted_at < '2020-05-12' AS faulty FROM {{billed_visits}})
GROUP BY ALL
