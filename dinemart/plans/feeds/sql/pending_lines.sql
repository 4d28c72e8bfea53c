-- Each line of a pending feed file, with its JSON document, its id and a verdict.
WITH lines AS (
    SELECT *, CASE WHEN object_key LIKE '%/userDetails.json' THEN 'users' ELSE 'places' END AS feed,
        CASE WHEN regexp_matches(line_text, '^\s*\{') AND json_valid(line_text) THEN line_text::JSON END AS document
    FROM bucket_lines
    WHERE object_key LIKE 'pending/%' AND regexp_matches(object_key, '/(user|place)Details\.json$')
), keyed AS (
    SELECT *, document ->> 'userId' AS user_id,
        try_cast(regexp_extract(document ->> 'placeId', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS place_id,
        CASE feed
            WHEN 'users' THEN json_type(document, ['userPaymentMethods', 'favCuisine', 'placeInteractionDetails'])
            ELSE json_type(document, ['acceptedPayments', 'servedCuisines', 'parkingType'])
        END AS list_types,
        CASE feed WHEN 'users' THEN json_type(document, '$.placeInteractionDetails[*]') ELSE [] END AS visit_types
    FROM lines
)
SELECT * EXCLUDE (list_types, visit_types),
    CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN document IS NULL THEN 'not_json_object'
        WHEN len(list_filter(list_types, lambda t: t NOT IN ('ARRAY', 'NULL'))) > 0 THEN 'bad_list'
        WHEN len(list_filter(visit_types, lambda t: t NOT IN ('OBJECT', 'NULL'))) > 0 THEN 'bad_list'
        WHEN CASE feed WHEN 'users' THEN user_id IS NULL ELSE place_id IS NULL END THEN 'bad_key'
        ELSE 'accepted'
    END AS verdict
FROM keyed
