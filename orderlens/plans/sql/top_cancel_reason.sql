-- The most common reason among today's canceled orders.
SELECT coalesce(nullif(trim(cancel_reason), ''), 'não informado') AS reason, count(*) AS orders
FROM order_book
WHERE status = 'canceled' AND created_at >= TIMESTAMPTZ '2024-08-27 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1 ORDER BY orders DESC, reason LIMIT 1
