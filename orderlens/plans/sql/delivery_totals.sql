-- Delivery orders, revenue and orders with a neighborhood over the rolling 90 days.
SELECT count(*) AS orders, round(coalesce(sum(total), 0), 2)::DECIMAL(12,2) AS revenue, count(neighborhood) AS with_neighborhood
FROM order_book
WHERE status <> 'canceled' AND order_type = 'delivery'
  AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
