-- Share of the last 28 days' units with a recipe and the eight best sellers without one.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled' AND created_at >= TIMESTAMPTZ '2024-07-30 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), p AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, max(i.name) AS name, sum(i.quantity) AS qty
  FROM order_lines i JOIN o USING (store_id, order_id) LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1
), f AS (SELECT p.*, p.product_key IN (SELECT product FROM recipes) AS has FROM p),
top AS (SELECT * FROM f WHERE NOT coalesce(has, false) ORDER BY qty DESC NULLS LAST, product_key ASC NULLS LAST LIMIT 8)
SELECT (CASE WHEN sum(qty) > 0 THEN round(100.0 * coalesce(sum(qty) FILTER (WHERE has), 0) / sum(qty)) ELSE 0 END)::DOUBLE AS pct,
       coalesce((SELECT string_agg(name || ' (' || qty || ')', ', ' ORDER BY qty DESC NULLS LAST, product_key ASC NULLS LAST) FROM top), '') AS missing
FROM f
