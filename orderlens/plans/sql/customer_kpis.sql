-- Customer base headline over the all-time rollup.
WITH r AS (
  SELECT store_id, customer_id, count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0) AS spend, min(created_at) AS first_order_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeaters,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE orders >= 2) / count(*), 1) ELSE 0 END AS repeat_pct,
       count(*) FILTER (WHERE first_order_at >= TIMESTAMPTZ '2024-07-28 23:00:00+00') AS new_30d,
       coalesce(round(avg(spend), 2), 0)::DECIMAL(12,2) AS mean_spend
FROM r
