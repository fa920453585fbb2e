-- Order lines of known POS sales from their earliest non-empty item document.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('pos', 'pos_items') AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, kind, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
known AS (SELECT DISTINCT store_id, j->>'id_sale' AS order_id FROM u WHERE kind = 'pos' AND coalesce(j->>'id_sale', '') <> ''),
docs AS (
  SELECT * FROM (
    SELECT u.store_id, u.j->>'id_sale' AS order_id, u.j,
           row_number() OVER (PARTITION BY u.store_id, u.j->>'id_sale' ORDER BY u.received_at, u.event_id) AS k
    FROM u JOIN known ON known.store_id = u.store_id AND known.order_id = u.j->>'id_sale'
    WHERE u.kind = 'pos_items' AND json_type(u.j->'items') = 'ARRAY' AND json_array_length(u.j->'items') > 0
  ) WHERE k = 1
), items AS (
  SELECT d.store_id, d.order_id, x.i - 1 AS pos, x.item FROM docs d, unnest(json_extract(d.j, '$.items[*]')) WITH ORDINALITY AS x(item, i)
)
SELECT store_id, order_id, pos::VARCHAR AS line_path, 0 AS depth, item->>'id_sale_item' AS item_id, item->>'desc_sale_item' AS name,
       NULL::VARCHAR AS category, coalesce(nullif(TRY_CAST(item->>'quantity' AS INT), 0), 1) AS quantity,
       coalesce(TRY_CAST(item->>'unit_price' AS DECIMAL(12,2)), 0) AS unit_price,
       (coalesce(nullif(TRY_CAST(item->>'quantity' AS INT), 0), 1) * coalesce(TRY_CAST(item->>'unit_price' AS DECIMAL(12,2)), 0))::DECIMAL(12,2) AS total
FROM items WHERE (item->>'deleted') IS NULL OR (item->>'deleted') <> 'S'
