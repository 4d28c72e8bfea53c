WITH latest AS (
    SELECT table_name, place_id, attr_value FROM {{delivered_place_lists}}
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY table_name, place_id)
)
SELECT * FROM {{stored_place_lists}} stored ANTI JOIN latest USING (table_name, place_id)
UNION ALL SELECT * FROM latest
