WITH delivered AS (SELECT table_name, user_id, attr_value FROM {{delivered_user_lists}})
SELECT * FROM {{stored_user_lists}} stored ANTI JOIN delivered USING (table_name, user_id)
UNION ALL SELECT * FROM delivered
