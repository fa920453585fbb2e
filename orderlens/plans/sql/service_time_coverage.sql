-- Share of valid orders with a measurable service time.
WITH a AS (
  SELECT count(*) AS valid_orders,
         count(*) FILTER (WHERE status IN ('closed', 'delivered') AND completed_at > created_at
                          AND (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 BETWEEN 1 AND 180) AS measurable
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT valid_orders, measurable,
       (CASE WHEN valid_orders > 0 THEN round(100.0 * measurable / valid_orders) ELSE 0 END)::INT AS coverage_pct,
       (CASE WHEN valid_orders > 0 THEN round(100.0 * measurable / valid_orders) ELSE 0 END) < 70 AS low
FROM a
