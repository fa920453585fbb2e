-- This calendar 30 days against the 30 local days before.
WITH a AS (
  SELECT coalesce(sum(total) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00'), 0) AS ra,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00') AS valid_orders_a,
         coalesce(sum(total) FILTER (WHERE created_at < TIMESTAMPTZ '2024-07-29 03:00:00+00'), 0) AS rb,
         count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2024-07-29 03:00:00+00') AS valid_orders_b
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT round(ra, 2)::DECIMAL(12,2) AS revenue_a, valid_orders_a, round(rb, 2)::DECIMAL(12,2) AS revenue_b, valid_orders_b,
       CASE WHEN rb <> 0 THEN 100.0 * (ra - rb)::DOUBLE / rb::DOUBLE END AS revenue_change_pct,
       CASE WHEN valid_orders_b <> 0 THEN 100.0 * (valid_orders_a - valid_orders_b) / valid_orders_b END AS orders_change_pct
FROM a
