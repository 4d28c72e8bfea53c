SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type_name,
    column_name IN ('visit_year', 'visit_month', 'visit_day') AS is_partition,
    0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN (
    'user_profiles', 'user_cuisines', 'user_payment_methods', 'place_cuisines', 'place_payment_methods',
    'place_parking', 'fct_visits'
)
