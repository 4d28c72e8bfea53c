WITH cells AS (
    SELECT field_name, value
    FROM user_details UNPIVOT INCLUDE NULLS (value FOR field_name IN (
        activity, ambience, budget, dress_preference, drink_level, hijos, interest, marital_status, personality,
        religion, smoker, transport, birth_year, weight, height, latitude, longitude
    ))
)
SELECT field_name, count(*) AS doc_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (contains(value, '?')) AS placeholder_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    CASE
        WHEN field_name IN ('birth_year', 'weight') THEN
            count(value) - count(try_cast(regexp_extract(value, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER))
        WHEN field_name IN ('height', 'latitude', 'longitude') THEN count(value) - count(*) FILTER (
            isfinite(try_cast(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS FLOAT))
        )
    END AS unparsable_count
FROM cells
GROUP BY field_name
