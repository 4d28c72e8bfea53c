WITH erased AS (SELECT DISTINCT user_id FROM erasure_requests WHERE user_id IS NOT NULL), others AS (
    SELECT table_name, erased.user_id IS NULL AS stays FROM {{stored_user_lists}} LEFT JOIN erased USING (user_id)
    UNION ALL SELECT 'user_profiles', erased.user_id IS NULL FROM user_profiles LEFT JOIN erased USING (user_id)
    UNION ALL SELECT 'quarantine_entries', NOT EXISTS (
        FROM erased WHERE regexp_matches(entry_text, '"userId" *: *"' || regexp_escape(user_id) || '"')
    ) FROM quarantine_entries
    UNION ALL SELECT unnest(['user_profiles', 'user_cuisines', 'user_payment_methods', 'quarantine_entries']), NULL
)
SELECT 'fct_visits' AS table_name, visit_year, visit_month, visit_day, count(*) AS rows_before,
    count(*) FILTER (erased.user_id IS NULL) AS rows_after,
    round(sum(bill) FILTER (erased.user_id IS NULL), 2) AS sales_after, count(erased.user_id) > 0 AS files_changed
FROM {{billed_visits}} LEFT JOIN erased USING (user_id)
GROUP BY ALL
UNION ALL SELECT table_name, NULL, NULL, NULL, count(stays), count(*) FILTER (stays), NULL, NULL
FROM others
GROUP BY ALL
