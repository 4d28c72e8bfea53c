SELECT DISTINCT place_id, cuisine FROM place_cuisines WHERE place_id IS NOT NULL AND cuisine <> 'unknown'
