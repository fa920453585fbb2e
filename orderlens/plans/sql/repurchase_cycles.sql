-- Mean days between consecutive valid orders for the 2nd to 8th order.
WITH v AS (
  SELECT store_id, customer_id, created_at,
         row_number() OVER (PARTITION BY store_id, customer_id ORDER BY created_at, order_id) AS n,
         lag(created_at) OVER (PARTITION BY store_id, customer_id ORDER BY created_at, order_id) AS prev_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT n::INT AS n, round(avg(epoch_us(created_at) - epoch_us(prev_at)) / 86400000000.0, 1) AS mean_days, count(*) AS customers
FROM v WHERE n BETWEEN 2 AND 8 GROUP BY n
