WITH delivered AS (
    SELECT table_name, try_cast(id AS BIGINT) AS place_id, attr_value
    FROM {{pending_list_rows}}
    WHERE table_name LIKE 'place%'
)
SELECT * FROM {{stored_place_lists}} stored ANTI JOIN delivered USING (table_name, place_id)
UNION ALL SELECT * FROM delivered
