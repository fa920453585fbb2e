-- Orders per weekday and hour over the rolling 60 days, zero-filled across the busy hours.
WITH c AS (
  SELECT dayofweek(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS dow, hour(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS hour,
         count(*) AS n
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1, 2
), b AS (SELECT greatest(min(hour) - 1, 0) AS lo, least(max(hour) + 1, 23) AS hi FROM c HAVING count(*) > 0)
SELECT d.range::INT AS dow, h.range::INT AS hour, coalesce(c.n, 0) AS orders
FROM b, range(7) d, range(b.lo, b.hi + 1) h LEFT JOIN c ON c.dow = d.range AND c.hour = h.range
