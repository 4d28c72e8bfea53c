-- The rows that the accepted pending lines give the five list tables. Place ids are given as text.
WITH accepted AS (
    SELECT feed, document, CASE feed WHEN 'users' THEN user_id ELSE place_id::VARCHAR END AS id
    FROM {{pending_lines}}
    WHERE verdict = 'accepted'
), lists (feed, table_name, field) AS (
    VALUES ('users', 'user_payment_methods', 'userPaymentMethods'), ('users', 'user_cuisines', 'favCuisine'),
        ('places', 'place_payment_methods', 'acceptedPayments'), ('places', 'place_cuisines', 'servedCuisines'),
        ('places', 'place_parking', 'parkingType')
)
SELECT table_name, id,
    lower(replace(unnest(coalesce(from_json(document -> field, '["VARCHAR"]'), ['unknown'])), '-', '_')) AS attr_value
FROM accepted JOIN lists USING (feed)
