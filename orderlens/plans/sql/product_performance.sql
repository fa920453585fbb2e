-- Per product over the rolling 90 days: quantity, revenue, mean price and unit cost.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, max(i.name) AS name, sum(i.quantity) AS quantity,
         sum(i.total) AS rev
  FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1 HAVING sum(i.quantity) > 0
)
SELECT g.product_key, g.name, g.quantity, round(g.rev, 2)::DECIMAL(12,2) AS revenue,
       round(g.rev / g.quantity, 2)::DECIMAL(12,2) AS mean_price, c.cost
FROM g LEFT JOIN product_costs c ON c.product = g.product_key
