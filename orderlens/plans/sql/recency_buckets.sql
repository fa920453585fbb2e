-- Customers per bucket of days since the last valid order.
WITH r AS (
  SELECT max(created_at) FILTER (WHERE status <> 'canceled') AS last_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY store_id, customer_id HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT CASE WHEN last_at >= TIMESTAMPTZ '2024-07-28 23:00:00+00' THEN 'Últimos 30 dias'
            WHEN last_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' THEN '30 a 60 dias'
            WHEN last_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' THEN '60 a 90 dias'
            ELSE 'Mais de 90 dias' END AS bucket, count(*) AS customers
FROM r GROUP BY 1
