-- The stored visits, with `bill` for an amount that can be added up.
SELECT *, CASE WHEN isfinite(sales_amount) THEN sales_amount END AS bill FROM fct_visits
