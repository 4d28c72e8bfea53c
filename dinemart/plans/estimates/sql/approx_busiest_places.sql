SELECT cuisine, place_id, (sum(count(*)) OVER (PARTITION BY cuisine))::BIGINT AS cuisine_visits,
    count(*) AS visit_estimate
FROM fct_visits JOIN {{known_place_cuisines}} USING (place_id)
GROUP BY cuisine, place_id
QUALIFY 100 * visit_estimate >= cuisine_visits
