WITH latest AS (
    SELECT * FROM {{delivered_user_lists}}
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY table_name, user_id)
)
SELECT *, NULL::TIMESTAMP AS delivered_at FROM {{stored_user_lists}} stored ANTI JOIN latest USING (table_name, user_id)
UNION ALL SELECT * FROM latest
