SELECT object_key, regexp_extract(object_key, '[^/]*$') AS file_name,
    CASE file_name WHEN 'userDetails.json' THEN 'users' WHEN 'placeDetails.json' THEN 'places' ELSE 'other' END AS feed,
    count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count, max(modified_at) AS modified_at,
    count(*) OVER (PARTITION BY regexp_extract(object_key, '[^/]*$')) - 1 AS same_name_count
FROM bucket_lines
WHERE object_key LIKE 'pending/%' AND object_key NOT LIKE '%/'
GROUP BY object_key
