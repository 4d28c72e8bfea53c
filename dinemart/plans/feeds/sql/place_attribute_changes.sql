WITH delivered AS (SELECT table_name, place_id, attr_value FROM {{delivered_place_lists}}),
replaced AS (SELECT * FROM {{stored_place_lists}} stored SEMI JOIN delivered USING (table_name, place_id))
SELECT *, 'added' AS change_kind FROM (SELECT * FROM delivered EXCEPT SELECT * FROM replaced)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM replaced EXCEPT SELECT * FROM delivered)
