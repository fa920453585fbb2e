-- Weekly ingredient needs from the last four weeks of units, recipes and the rolling trend factor.
WITH v AS (SELECT created_at FROM order_book WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'),
t AS (
  SELECT count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-30 23:00:00+00') AS recent,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-02 23:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-30 23:00:00+00') AS prior
  FROM v
), fac AS (SELECT CASE WHEN prior >= 20 THEN least(1.5, greatest(0.6, recent / prior)) ELSE 1.0 END AS f FROM t),
o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled' AND created_at >= TIMESTAMPTZ '2024-07-30 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), u AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, sum(i.quantity) AS qty
  FROM order_lines i JOIN o USING (store_id, order_id) LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1
), n AS (
  SELECT r.ingredient, r.uom, round(sum(u.qty / 4 * r.quantity) * (SELECT f FROM fac), 2)::DECIMAL(14,2) AS need
  FROM u JOIN recipes r ON r.product = u.product_key GROUP BY 1, 2
)
SELECT ingredient, uom, need,
       CASE WHEN uom = 'un' THEN ceil(need * 1.15)::DOUBLE ELSE round((need * 1.15)::DOUBLE, 1) END AS buy
FROM n
