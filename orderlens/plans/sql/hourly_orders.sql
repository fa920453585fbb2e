-- Valid orders per local hour, all 24 hours.
WITH c AS (
  SELECT hour(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS hour, count(*) AS n
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1
)
SELECT h.range::INT AS hour, coalesce(c.n, 0) AS orders FROM range(24) h LEFT JOIN c ON c.hour = h.range
