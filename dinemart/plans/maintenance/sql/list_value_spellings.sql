WITH spellings AS (
    SELECT table_name, attr_value, count(*) AS row_count, regexp_replace(attr_value, '[^\pL\pN]', '', 'g') AS letters
    FROM (
        SELECT table_name, attr_value FROM {{stored_user_lists}}
        UNION ALL SELECT table_name, attr_value FROM {{stored_place_lists}}
    )
    GROUP BY table_name, attr_value
)
SELECT table_name, attr_value, row_count,
    first_value(attr_value) OVER (PARTITION BY table_name, letters ORDER BY row_count DESC, attr_value)
        AS preferred_value
FROM spellings
WHERE letters <> ''
QUALIFY count(*) OVER (PARTITION BY table_name, letters) > 1
