-- Monthly cohorts by first valid order and active customers per month offset.
WITH a AS (
  SELECT DISTINCT store_id, customer_id, date_trunc('month', timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS month
  FROM order_book
  WHERE customer_id IS NOT NULL AND status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (
  SELECT *, min(month) OVER (PARTITION BY store_id, customer_id) AS cohort FROM a
), g AS (
  SELECT cohort, ((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)))::INT AS m, count(*) AS active
  FROM c GROUP BY 1, 2
)
SELECT cohort, m, active, max(active) FILTER (WHERE m = 0) OVER (PARTITION BY cohort) AS size,
       round_even(100.0 * active / max(active) FILTER (WHERE m = 0) OVER (PARTITION BY cohort), 1) AS pct
FROM g
