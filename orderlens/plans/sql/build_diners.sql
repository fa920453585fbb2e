-- Per-store customers from the first version of each order in the feed.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill', 'pos') AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, kind, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
v AS (
  SELECT event_id, received_at, store_id,
         CASE WHEN kind = 'pos' THEN j->>'id_sale' ELSE j->>'id' END AS order_id,
         CASE WHEN kind = 'pos' THEN j->'customer'->>'id_customer' ELSE j->'customer'->>'id' END AS customer_id,
         j->'customer'->>'name' AS name,
         CASE WHEN kind = 'pos' THEN CASE WHEN json_type(j->'customer'->'phone') = 'ARRAY' THEN j->'customer'->'phone'->>0 END
              ELSE j->'customer'->>'phone' END AS phone,
         coalesce(TRY_CAST(CASE WHEN kind = 'pos' THEN j->>'total_amount' ELSE j->>'total' END AS DECIMAL(12,2)), 0) AS total,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'created_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'created_at')
                       ELSE trim(j->>'created_at') || 'Z' END AS TIMESTAMPTZ) AS created_at
  FROM u
), f AS (
  SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS k
                 FROM v WHERE coalesce(order_id, '') <> '') WHERE k = 1 AND coalesce(customer_id, '') <> ''
)
SELECT store_id, customer_id,
       arg_max(name, received_at::VARCHAR || lpad(event_id::VARCHAR, 20, '0')) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(phone, received_at::VARCHAR || lpad(event_id::VARCHAR, 20, '0')) FILTER (WHERE phone IS NOT NULL) AS phone,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at, count(*) AS order_count,
       sum(total)::DECIMAL(12,2) AS total_spent
FROM f GROUP BY 1, 2
