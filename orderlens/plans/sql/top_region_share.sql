-- The busiest mapped delivery region and its share of all delivery orders.
WITH d AS (
  SELECT nullif(trim(region), '') AS region FROM order_book
  WHERE status <> 'canceled' AND order_type = 'delivery'
    AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (SELECT region, count(*) AS n FROM d WHERE region IS NOT NULL GROUP BY 1)
SELECT region, n AS orders, round_even(100.0 * n / (SELECT count(*) FROM d), 1) AS pct
FROM g ORDER BY n DESC, region LIMIT 1
