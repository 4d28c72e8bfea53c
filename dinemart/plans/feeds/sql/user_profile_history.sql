WITH deliveries AS (
    SELECT user_id, delivered_at, struct_pack(
        activity, ambience, budget, dress_preference, drink_level, hijos, interest, marital_status, personality,
        religion, smoker, transport
    ) AS answers
    FROM {{delivered_profiles}}
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY user_id, delivered_at)
), changes AS (
    SELECT * FROM deliveries
    QUALIFY answers::JSON IS DISTINCT FROM lag(answers::JSON) OVER (PARTITION BY user_id ORDER BY delivered_at)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version_no, delivered_at AS valid_from,
    lead(delivered_at) OVER history AS valid_to, answers.*
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY delivered_at)
