-- Customers per local week of their first order (any status).
WITH r AS (
  SELECT min(created_at) AS first_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY store_id, customer_id HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT date_trunc('week', (timezone('UTC', first_at) - INTERVAL 3 HOUR)::DATE)::DATE AS week_start, count(*) AS customers
FROM r GROUP BY 1
