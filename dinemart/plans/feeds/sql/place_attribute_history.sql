WITH listed AS (
    SELECT DISTINCT * FROM {{delivered_place_lists}}
), deliveries AS (
    SELECT table_name, place_id, delivered_at, list({'value': attr_value}) AS listed_values FROM listed GROUP BY ALL
), ended AS (
    SELECT listed.*, min(later.delivered_at) AS valid_to
    FROM listed LEFT JOIN deliveries later
        ON later.table_name = listed.table_name AND later.place_id = listed.place_id
        AND later.delivered_at > listed.delivered_at
        AND NOT list_contains(later.listed_values, {'value': listed.attr_value})
    GROUP BY ALL
)
SELECT table_name, place_id, attr_value, min(delivered_at) AS valid_from, valid_to FROM ended GROUP BY ALL
