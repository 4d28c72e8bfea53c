WITH RECURSIVE favourites AS {{known_user_cuisines}},
population AS (SELECT count(DISTINCT user_id) AS n FROM favourites),
liked AS (
    SELECT user_id, [cuisine] AS cuisines
    FROM favourites, population
    QUALIFY count(*) OVER (PARTITION BY cuisine) >= greatest(5, n / 200)
    UNION ALL
    SELECT liked.user_id, list_append(liked.cuisines, cuisine)
    FROM liked JOIN favourites ON favourites.user_id = liked.user_id AND cuisine > liked.cuisines[-1], population
    QUALIFY count(*) OVER (PARTITION BY liked.cuisines, cuisine) >= greatest(5, n / 200)
)
SELECT cuisines, len(cuisines)::INTEGER AS set_size, count(*) AS user_count, count(*) / n AS user_share
FROM liked, population
GROUP BY cuisines, n
