-- Pairs of products that share an order, with their lift.
WITH b AS (
  SELECT DISTINCT l.store_id, l.order_id, coalesce(a.canonical, lower(trim(l.name))) AS p
  FROM order_lines l JOIN order_book o ON o.store_id = l.store_id AND o.order_id = l.order_id
  LEFT JOIN product_aliases a ON a.alias = lower(trim(l.name))
  WHERE o.status <> 'canceled' AND o.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
    AND l.depth = 0 AND l.quantity > 0 AND l.name IS NOT NULL
), s AS (SELECT p, count(*) AS n FROM b GROUP BY 1)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT store_id, order_id FROM b)) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM b x JOIN b y ON x.store_id = y.store_id AND x.order_id = y.order_id AND x.p < y.p
JOIN s sa ON sa.p = x.p JOIN s sb ON sb.p = y.p
GROUP BY 1, 2
