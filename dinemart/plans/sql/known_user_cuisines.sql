SELECT DISTINCT user_id, cuisine FROM user_cuisines WHERE user_id IS NOT NULL AND cuisine <> 'unknown'
