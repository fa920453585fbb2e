-- First-month retention of the latest complete cohort against the earliest.
WITH a AS (
  SELECT DISTINCT store_id, customer_id, date_trunc('month', timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS month
  FROM order_book
  WHERE customer_id IS NOT NULL AND status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (SELECT *, min(month) OVER (PARTITION BY store_id, customer_id) AS cohort FROM a),
g AS (SELECT cohort, ((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort))) AS m, count(*) AS active FROM c GROUP BY 1, 2),
p AS (
  SELECT g1.cohort, round_even(100.0 * g1.active / g0.active, 1) AS pct1
  FROM g g1 JOIN g g0 ON g0.cohort = g1.cohort AND g0.m = 0
  WHERE g1.m = 1 AND g1.cohort <> DATE '2024-08-01'
)
SELECT min(cohort) AS earliest_cohort, max(cohort) AS latest_cohort, arg_min(pct1, cohort) AS earliest_pct,
       arg_max(pct1, cohort) AS latest_pct, arg_max(pct1, cohort) - arg_min(pct1, cohort) AS delta,
       arg_max(pct1, cohort) - arg_min(pct1, cohort) >= 0 AS improving
FROM p HAVING count(*) >= 2
