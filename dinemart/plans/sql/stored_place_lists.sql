SELECT 'place_payment_methods' AS table_name, place_id, payment_method AS attr_value FROM place_payment_methods
UNION ALL SELECT 'place_cuisines', place_id, cuisine FROM place_cuisines
UNION ALL SELECT 'place_parking', place_id, parking_type FROM place_parking
