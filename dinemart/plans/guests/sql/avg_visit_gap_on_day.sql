SELECT user_id, avg_hrs FROM {{daily_visit_gaps}} WHERE visit_year = 2020 AND visit_month = 5 AND visit_day = 10
