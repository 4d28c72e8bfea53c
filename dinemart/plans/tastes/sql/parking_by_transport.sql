WITH transports AS (
    SELECT user_id, max(transport) AS transport
    FROM user_profiles
    WHERE transport <> 'unknown'
    GROUP BY user_id
    HAVING count(DISTINCT transport) = 1
), parking AS (SELECT DISTINCT * FROM place_parking WHERE parking_type <> 'unknown')
SELECT transport, parking_type, count(*) AS visit_count,
    count(*) / sum(count(*)) OVER (PARTITION BY transport) AS transport_share,
    transport_share / (sum(count(*)) OVER (PARTITION BY parking_type) / sum(count(*)) OVER ()) AS lift
FROM fct_visits JOIN transports USING (user_id) JOIN parking USING (place_id)
GROUP BY transport, parking_type
