-- Per customer with a valid order, over all orders up to the report instant.
SELECT store_id, customer_id, count(*) FILTER (WHERE status <> 'canceled') AS orders,
       coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0)::DECIMAL(12,2) AS spend,
       min(created_at) AS first_order_at, max(created_at) FILTER (WHERE status <> 'canceled') AS last_order_at
FROM order_book
WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
