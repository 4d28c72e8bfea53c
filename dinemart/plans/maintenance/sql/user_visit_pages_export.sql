WITH documents AS (
    SELECT user_id, visits, (len(visits) + 99) // 100 AS page_count FROM {{user_documents_export}}
), pages AS (
    SELECT *, unnest(generate_series(1, page_count)) AS page_no FROM documents
)
SELECT user_id, page_no, page_count, visits[100 * page_no - 99 : 100 * page_no] AS visits
FROM pages
