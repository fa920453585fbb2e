-- Revenue and valid orders per local date of the calendar 30 days.
SELECT (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS day, round(sum(total), 2)::DECIMAL(12,2) AS revenue, count(*) AS orders
FROM order_book
WHERE status <> 'canceled'
  AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1
