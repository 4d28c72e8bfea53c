SELECT *, NULL::TIMESTAMP AS delivered_at FROM user_profiles ANTI JOIN user_details USING (user_id)
UNION ALL
SELECT * EXCLUDE (doc_id) FROM {{delivered_profiles}}
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY user_id)
