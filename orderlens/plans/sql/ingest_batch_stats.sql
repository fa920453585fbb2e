-- Per store: usable polling events, distinct orders and how many are new.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind = 'polling' AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT store_id, CASE WHEN obj THEN payload::JSON->>'id' END AS order_id FROM e WHERE obj),
k AS (SELECT store_id, order_id, count(*) AS n FROM u WHERE coalesce(order_id, '') <> '' GROUP BY 1, 2)
SELECT k.store_id, sum(n)::BIGINT AS events, count(*) AS orders,
       count(*) FILTER (WHERE b.order_id IS NULL) AS new_orders, count(*) FILTER (WHERE b.order_id IS NOT NULL) AS updated_orders
FROM k LEFT JOIN order_book b ON b.store_id = k.store_id AND b.order_id = k.order_id
GROUP BY k.store_id
