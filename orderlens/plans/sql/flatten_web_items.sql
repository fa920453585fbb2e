-- Item lines of each web order's latest version, at any nesting depth.
WITH RECURSIVE e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill') AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
l AS (
  SELECT * FROM (
    SELECT store_id, j->>'id' AS order_id, j,
           row_number() OVER (PARTITION BY store_id, j->>'id' ORDER BY received_at DESC, event_id DESC) AS k
    FROM u WHERE coalesce(j->>'id', '') <> '') WHERE k = 1
), tree(store_id, order_id, line_path, depth, node) AS (
  SELECT l.store_id, l.order_id, (x.i - 1)::VARCHAR, 0, x.node
  FROM l, unnest(CASE WHEN json_type(l.j->'items') = 'ARRAY' THEN json_extract(l.j, '$.items[*]') END) WITH ORDINALITY AS x(node, i)
  UNION ALL
  SELECT t.store_id, t.order_id, t.line_path || '.' || (c.i - 1)::VARCHAR, t.depth + 1, c.node
  FROM tree t, unnest(CASE WHEN json_type(t.node->'items') = 'ARRAY' THEN json_extract(t.node, '$.items[*]') END) WITH ORDINALITY AS c(node, i)
)
SELECT store_id, order_id, line_path, depth::INT AS depth, node->>'item_id' AS item_id, node->>'name' AS name,
       node->>'kind' AS category, TRY_CAST(node->>'quantity' AS INT) AS quantity,
       TRY_CAST(node->>'unit_price' AS DECIMAL(12,2)) AS unit_price, TRY_CAST(node->>'total_price' AS DECIMAL(12,2)) AS total
FROM tree
