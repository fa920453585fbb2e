-- Customers per order-count bucket.
WITH r AS (
  SELECT count(*) FILTER (WHERE status <> 'canceled') AS orders
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY store_id, customer_id HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT CASE WHEN orders = 1 THEN '1 pedido' WHEN orders <= 3 THEN '2 a 3' WHEN orders <= 6 THEN '4 a 6' ELSE '7 ou mais' END AS bucket,
       count(*) AS customers
FROM r GROUP BY 1
