-- The cleaned and typed profile of each landed user document.
WITH parsed AS (
    SELECT user_id,
        lower(regexp_replace(replace(COLUMNS([
            'activity', 'ambience', 'budget', 'dress_preference', 'drink_level', 'hijos', 'interest',
            'marital_status', 'personality', 'religion', 'smoker', 'transport'
        ]), '?', 'unknown'), '[\s\v-]', '_', 'g')),
        try_cast(regexp_extract(COLUMNS(['birth_year', 'weight']), '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        try_cast(regexp_extract(
            COLUMNS(['height', 'latitude', 'longitude']), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS FLOAT),
        delivered_at, doc_id
    FROM user_details
    WHERE user_id IS NOT NULL
)
SELECT * REPLACE (
    CASE WHEN isfinite(height) THEN height END AS height,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude
)
FROM parsed
