-- Valid orders per order type of the calendar 30 days.
SELECT order_type, count(*) AS orders
FROM order_book
WHERE status <> 'canceled'
  AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1
