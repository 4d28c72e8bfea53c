WITH answers AS (
    SELECT user_id,
        CASE WHEN count(DISTINCT budget) = 1 THEN max(budget) END AS budget,
        CASE WHEN count(DISTINCT activity) = 1 THEN max(activity) END AS activity,
        CASE WHEN count(DISTINCT drink_level) = 1 THEN max(drink_level) END AS drink_level
    FROM user_profiles
    GROUP BY user_id
), visits AS (
    SELECT user_id, bill, coalesce(budget, 'unknown') AS budget, coalesce(activity, 'unknown') AS activity,
        coalesce(drink_level, 'unknown') AS drink_level
    FROM {{billed_visits}} LEFT JOIN answers USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT budget, activity, drink_level, count(*) AS visit_count, count(DISTINCT user_id) AS guest_count,
    round(sum(bill), 2) AS total_sales
FROM visits
GROUP BY CUBE (budget, activity, drink_level)
HAVING count(*) > 0
