-- Valid orders and revenue per local weekday, all seven.
WITH c AS (
  SELECT dayofweek(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS dow, count(*) AS n, sum(total) AS r
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1
)
SELECT d.range::INT AS dow, coalesce(c.n, 0) AS orders, round(coalesce(c.r, 0), 2)::DECIMAL(12,2) AS revenue
FROM range(7) d LEFT JOIN c ON c.dow = d.range
