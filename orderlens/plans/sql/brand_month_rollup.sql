-- Revenue and valid orders per local month and brand with subtotals.
WITH v AS (
  SELECT date_trunc('month', timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS month, brand, total FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT CASE grouping(month, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, brand, count(*) AS orders, sum(total)::DECIMAL(12,2) AS revenue
FROM v GROUP BY ROLLUP (month, brand)
