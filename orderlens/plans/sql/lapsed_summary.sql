-- Count and spend of all lapsed repeaters.
WITH r AS (
  SELECT count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0) AS spend,
         max(created_at) FILTER (WHERE status <> 'canceled') AS last_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY store_id, customer_id HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT count(*) AS customers, round(coalesce(sum(spend), 0), 2)::DECIMAL(12,2) AS spend
FROM r WHERE orders >= 2 AND last_at < TIMESTAMPTZ '2024-07-28 23:00:00+00'
