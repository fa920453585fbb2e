-- Last full week against the week before, with best and worst weekday, and per-brand rows.
WITH v AS (
  SELECT brand, total, (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS d FROM order_book
  WHERE status <> 'canceled' AND created_at >= TIMESTAMPTZ '2024-08-12 03:00:00+00' AND created_at < TIMESTAMPTZ '2024-08-26 03:00:00+00'
), l AS (SELECT * FROM v WHERE d >= DATE '2024-08-19'), p AS (SELECT * FROM v WHERE d < DATE '2024-08-19'),
bd AS (SELECT dayofweek(d) AS dow, coalesce(sum(total), 0) AS r FROM l GROUP BY 1),
a AS (
  SELECT (SELECT count(*) FROM l) AS orders, (SELECT round(coalesce(sum(total), 0), 2) FROM l)::DECIMAL(12,2) AS revenue,
         (SELECT count(*) FROM p) AS prior_orders, (SELECT round(coalesce(sum(total), 0), 2) FROM p)::DECIMAL(12,2) AS prior_revenue
)
SELECT 'all' AS scope, orders, revenue, prior_orders, prior_revenue,
       CASE WHEN prior_revenue <> 0 THEN 100.0 * (revenue - prior_revenue)::DOUBLE / prior_revenue::DOUBLE END AS revenue_change_pct,
       (SELECT dow FROM bd ORDER BY r DESC, dow LIMIT 1)::INT AS best_dow,
       (CASE WHEN (SELECT count(*) FROM bd) >= 2 THEN (SELECT dow FROM bd ORDER BY r, dow LIMIT 1) END)::INT AS worst_dow
FROM a
UNION ALL
SELECT brand, count(*), round(coalesce(sum(total), 0), 2)::DECIMAL(12,2), NULL, NULL, NULL, NULL, NULL
FROM l WHERE brand IS NOT NULL GROUP BY brand
