-- Menu engineering classes of costed products over the rolling 90 days.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled' AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, sum(i.quantity) AS quantity, sum(i.total) AS rev
  FROM order_lines i JOIN o USING (store_id, order_id) LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1 HAVING sum(i.quantity) > 0
), p AS (
  SELECT g.product_key, g.quantity, round(g.rev / g.quantity, 2)::DECIMAL(12,2) AS mean_price, c.cost
  FROM g LEFT JOIN product_costs c ON c.product = g.product_key
), m AS (SELECT *, mean_price - cost AS margin FROM p),
med AS (SELECT count(*) AS n, quantile_cont(quantity, 0.5) AS q, quantile_cont(margin, 0.5) AS mm FROM m WHERE cost IS NOT NULL)
SELECT product_key, quantity, mean_price, cost, margin::DECIMAL(12,2) AS margin,
       CASE WHEN cost IS NOT NULL THEN CASE WHEN mean_price > 0 THEN 100.0 * (margin / mean_price)::DOUBLE ELSE 0 END END AS margin_pct,
       (margin * quantity)::DECIMAL(12,2) AS profit,
       CASE WHEN cost IS NULL OR med.n < 2 THEN NULL
            WHEN quantity >= med.q AND margin >= med.mm THEN 'star' WHEN quantity >= med.q THEN 'plowhorse'
            WHEN margin >= med.mm THEN 'puzzle' ELSE 'dog' END AS class
FROM m, med
