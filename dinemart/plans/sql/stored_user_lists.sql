SELECT 'user_payment_methods' AS table_name, user_id, payment_method AS attr_value FROM user_payment_methods
UNION ALL SELECT 'user_cuisines', user_id, cuisine FROM user_cuisines
