SELECT table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY place_id NULLS FIRST, attr_value NULLS FIRST))::INTEGER
        AS row_no,
    place_id, attr_value
FROM {{stored_place_lists}}
QUALIFY row_no <= 20
