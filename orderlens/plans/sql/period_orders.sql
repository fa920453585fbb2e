-- Named reporting periods at 2024-08-27 23:00 UTC and the orders each covers.
WITH p(period, start_at, end_at, incl) AS (VALUES
  ('today', TIMESTAMPTZ '2024-08-27 03:00:00+00', TIMESTAMPTZ '2024-08-27 23:00:00+00', true),
  ('yesterday', TIMESTAMPTZ '2024-08-26 03:00:00+00', TIMESTAMPTZ '2024-08-27 03:00:00+00', false),
  ('this_week', TIMESTAMPTZ '2024-08-26 03:00:00+00', TIMESTAMPTZ '2024-08-27 23:00:00+00', true),
  ('last_week', TIMESTAMPTZ '2024-08-19 03:00:00+00', TIMESTAMPTZ '2024-08-26 03:00:00+00', false),
  ('this_month', TIMESTAMPTZ '2024-08-01 03:00:00+00', TIMESTAMPTZ '2024-08-27 23:00:00+00', true),
  ('last_month', TIMESTAMPTZ '2024-07-01 03:00:00+00', TIMESTAMPTZ '2024-08-01 03:00:00+00', false),
  ('calendar_30d', TIMESTAMPTZ '2024-07-29 03:00:00+00', TIMESTAMPTZ '2024-08-27 23:00:00+00', true),
  ('rolling_30d', TIMESTAMPTZ '2024-07-28 23:00:00+00', TIMESTAMPTZ '2024-08-27 23:00:00+00', true)
)
SELECT p.period, p.start_at, p.end_at, count(o.order_id) AS orders,
       count(o.order_id) FILTER (WHERE o.status <> 'canceled') AS valid_orders
FROM p LEFT JOIN order_book o
  ON o.created_at >= p.start_at AND (o.created_at < p.end_at OR (p.incl AND o.created_at = p.end_at))
GROUP BY p.period, p.start_at, p.end_at
