WITH corrected AS (
    SELECT entry_id, kind,
        CASE WHEN regexp_matches(c.entry_text, '^\s*\{') AND json_valid(c.entry_text) THEN c.entry_text::JSON END AS doc
    FROM quarantine_entries JOIN quarantine_corrections c USING (entry_id)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), elements AS (
    SELECT entry_id, doc, unnest(from_json(doc -> 'placeInteractionDetails', '["JSON"]')) AS v
    FROM corrected WHERE kind = 'user'
    UNION ALL SELECT entry_id, doc, doc FROM corrected WHERE kind NOT IN ('user', 'place')
), visits AS (
    SELECT entry_id, doc ->> 'userId' AS user_id,
        try_cast(regexp_extract(v ->> 'placeID', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS place_id,
        try_cast(regexp_extract(
            v ->> 'visitDate',
            '^(\d{4}-\d\d-\d\d)([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$', 1
        ) AS DATE) AS visit_date
    FROM elements
), listed AS (
    SELECT *,
        CASE kind
            WHEN 'user' THEN json_extract(doc, ['userPaymentMethods', 'favCuisine'])
            WHEN 'place' THEN json_extract(doc, ['acceptedPayments', 'servedCuisines', 'parkingType'])
        END AS lists
    FROM corrected
), judged AS (
    SELECT entry_id,
        list_sum(list_transform(lists, lambda l: if(json_type(l) = 'ARRAY', json_array_length(l), 1))) AS elements,
        CASE
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN len(list_filter(lists, lambda l: json_type(l) NOT IN ('ARRAY', 'NULL'))) > 0 THEN 'bad_list'
            WHEN kind = 'place' THEN if(
                try_cast(regexp_extract(doc ->> 'placeId', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) IS NULL,
                'bad_key', 'loaded'
            )
            WHEN kind = 'user' AND json_type(doc, 'placeInteractionDetails') NOT IN ('ARRAY', 'NULL') THEN 'bad_list'
            WHEN kind = 'user' AND NOT json_type(doc, '$.placeInteractionDetails[*]') <@ ['OBJECT', 'NULL']
                THEN 'bad_list'
            WHEN (doc ->> 'userId') IS NULL THEN 'bad_key'
            WHEN kind = 'user' THEN 'loaded'
            WHEN entry_id IN (SELECT entry_id FROM visits WHERE place_id IS NULL) THEN 'bad_key'
            WHEN entry_id IN (SELECT entry_id FROM visits WHERE visit_date IS NULL) THEN 'bad_date'
            ELSE 'loaded'
        END AS verdict
    FROM listed
), added AS (
    SELECT min(entry_id) AS entry_id
    FROM visits JOIN judged USING (entry_id) ANTI JOIN fct_visits USING (user_id, place_id, visit_date)
    WHERE verdict = 'loaded' AND place_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY user_id, place_id, visit_date
)
SELECT entry_id, coalesce(verdict, 'uncorrected') AS outcome,
    coalesce(CASE WHEN verdict = 'loaded' THEN elements END, 0)::BIGINT AS list_rows,
    (SELECT count(*) FROM added WHERE added.entry_id = quarantine_entries.entry_id) AS new_visits
FROM quarantine_entries LEFT JOIN judged USING (entry_id)
