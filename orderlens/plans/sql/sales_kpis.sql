-- Headline sales of the calendar 30 local days ending at the report instant.
WITH w AS (
  SELECT * FROM order_book
  WHERE created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), a AS (
  SELECT coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0) AS revenue,
         count(*) FILTER (WHERE status <> 'canceled') AS valid_orders,
         avg(total) FILTER (WHERE status <> 'canceled') AS t,
         count(*) FILTER (WHERE status = 'canceled') AS canceled,
         count(*) AS all_orders
  FROM w
)
SELECT round(revenue, 2)::DECIMAL(12,2) AS revenue, valid_orders,
       coalesce(round(t, 2), 0)::DECIMAL(12,2) AS ticket, canceled, all_orders,
       CASE WHEN all_orders > 0 THEN 100.0 * canceled / all_orders ELSE 0 END AS cancel_rate_pct,
       valid_orders / 30.0 AS orders_per_day, revenue::DOUBLE / 30.0 AS revenue_per_day
FROM a
