SELECT * FROM user_profiles ANTI JOIN user_details USING (user_id)
UNION ALL SELECT * EXCLUDE (delivered_at, doc_id) FROM {{delivered_profiles}}
