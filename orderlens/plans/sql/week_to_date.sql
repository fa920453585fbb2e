-- This week so far against last week up to the same moment.
WITH a AS (
  SELECT count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-08-26 03:00:00+00') AS orders_this,
         sum(total) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-08-26 03:00:00+00') AS rt,
         count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2024-08-20 23:00:00+00') AS orders_last,
         sum(total) FILTER (WHERE created_at <= TIMESTAMPTZ '2024-08-20 23:00:00+00') AS rl
  FROM order_book
  WHERE status <> 'canceled' AND (
    (created_at >= TIMESTAMPTZ '2024-08-26 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00') OR
    (created_at >= TIMESTAMPTZ '2024-08-19 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-20 23:00:00+00'))
)
SELECT orders_this, round(coalesce(rt, 0), 2)::DECIMAL(12,2) AS revenue_this, orders_last,
       round(coalesce(rl, 0), 2)::DECIMAL(12,2) AS revenue_last,
       CASE WHEN orders_last > 0 THEN 100.0 * (orders_this - orders_last) / orders_last END AS orders_change_pct
FROM a
