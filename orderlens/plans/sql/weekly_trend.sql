-- Valid orders and revenue per local week over the rolling 84 days.
SELECT date_trunc('week', (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE)::DATE AS week_start, count(*) AS orders,
       round(sum(total), 2)::DECIMAL(12,2) AS revenue
FROM order_book
WHERE status <> 'canceled'
  AND created_at >= TIMESTAMPTZ '2024-06-04 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1
