-- Delivery areas of the rolling 90 days ranked by orders.
WITH d AS (
  SELECT coalesce(nullif(trim(region), ''), nullif(trim(neighborhood), ''), 'Sem endereço') AS area, *
  FROM order_book
  WHERE status <> 'canceled' AND order_type = 'delivery'
    AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT area, count(*) AS orders, sum(total) AS rev, round(avg(total), 2)::DECIMAL(12,2) AS ticket,
         count(DISTINCT (store_id, customer_id)) FILTER (WHERE customer_id IS NOT NULL) AS customers,
         round(avg(delivery_fee), 2)::DECIMAL(12,2) AS mean_fee
  FROM d GROUP BY 1 ORDER BY orders DESC, area LIMIT 25
)
SELECT area, orders, round(rev, 2)::DECIMAL(12,2) AS revenue, ticket, customers, mean_fee,
       100.0 * rev::DOUBLE / sum(rev) OVER ()::DOUBLE AS revenue_share_pct,
       (row_number() OVER (ORDER BY orders DESC, area))::INT AS rank
FROM g
