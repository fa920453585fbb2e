-- Dense cohort-by-month retention grid with elapsed empty months as zero.
WITH a AS (
  SELECT DISTINCT store_id, customer_id, date_trunc('month', timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS month
  FROM order_book
  WHERE customer_id IS NOT NULL AND status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (SELECT *, min(month) OVER (PARTITION BY store_id, customer_id) AS cohort FROM a),
g AS (SELECT cohort, ((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)))::INT AS m, count(*) AS active FROM c GROUP BY 1, 2),
r AS (SELECT g.*, round_even(100.0 * active / max(active) FILTER (WHERE m = 0) OVER (PARTITION BY cohort), 1) AS pct FROM g),
grid AS (SELECT DISTINCT cohort, s.range::INT AS m FROM r, range((SELECT max(m) FROM r) + 1) s)
SELECT grid.cohort, grid.m,
       CASE WHEN r.active IS NOT NULL THEN r.active WHEN grid.cohort + to_months(grid.m) <= DATE '2024-08-01' THEN 0 END AS active,
       CASE WHEN r.pct IS NOT NULL THEN r.pct WHEN grid.cohort + to_months(grid.m) <= DATE '2024-08-01' THEN 0.0 END AS pct,
       (grid.cohort + to_months(grid.m))::DATE = DATE '2024-08-01' AS partial
FROM grid LEFT JOIN r ON r.cohort = grid.cohort AND r.m = grid.m
