-- The order book after adding never-seen orders from their first history version.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind = 'backfill' AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
v AS (
  SELECT event_id, received_at, store_id, j->>'id' AS order_id, j->'customer'->>'id' AS customer_id, j->>'status' AS status,
         j->>'order_type' AS order_type, j->>'sales_channel' AS channel,
         coalesce(list_sum(list_transform(json_extract(j, '$.items[*]'),
                  lambda x: coalesce(TRY_CAST(x->>'total_price' AS DECIMAL(12,2)), 0))), 0)::DECIMAL(12,2) AS subtotal,
         coalesce(TRY_CAST(j->>'delivery_fee' AS DECIMAL(12,2)), 0) AS delivery_fee,
         coalesce(list_sum(list_transform(json_extract(j, '$.discounts[*]'),
                  lambda x: coalesce(TRY_CAST(x->>'total' AS DECIMAL(12,2)), 0))), 0)::DECIMAL(12,2) AS discount,
         coalesce(TRY_CAST(j->>'total' AS DECIMAL(12,2)), 0) AS total,
         j->'payments'->0->>'payment_method' AS payment_method,
         list_filter(list_transform(json_extract(j, '$.discounts[*]'), lambda x: x->>'coupon_name'), lambda c: coalesce(c, '') <> '')[1] AS coupon,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'created_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'created_at')
                       ELSE trim(j->>'created_at') || 'Z' END AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'updated_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'updated_at')
                       ELSE trim(j->>'updated_at') || 'Z' END AS TIMESTAMPTZ) AS completed_at,
         j->>'cancellation_reason' AS cancel_reason
  FROM u WHERE coalesce(j->>'id', '') <> ''
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS first_k,
            row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at DESC, event_id DESC) AS last_k
  FROM v
), f AS (SELECT * FROM r WHERE first_k = 1), l AS (SELECT * FROM r WHERE last_k = 1),
k AS (SELECT store_id, order_id FROM order_book UNION SELECT store_id, order_id FROM v)
SELECT k.store_id, k.order_id,
       CASE WHEN b.order_id IS NOT NULL THEN b.customer_id ELSE f.customer_id END AS customer_id,
       CASE WHEN b.order_id IS NOT NULL THEN b.status ELSE f.status END AS status,
       CASE WHEN b.order_id IS NOT NULL THEN b.order_type ELSE f.order_type END AS order_type,
       CASE WHEN b.order_id IS NOT NULL THEN b.channel ELSE f.channel END AS channel,
       CASE WHEN b.order_id IS NOT NULL THEN b.subtotal ELSE f.subtotal END AS subtotal,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivery_fee ELSE f.delivery_fee END AS delivery_fee,
       CASE WHEN b.order_id IS NOT NULL THEN b.discount ELSE f.discount END AS discount,
       CASE WHEN b.order_id IS NOT NULL THEN b.total ELSE f.total END AS total,
       CASE WHEN b.order_id IS NOT NULL THEN b.payment_method ELSE f.payment_method END AS payment_method,
       CASE WHEN b.order_id IS NOT NULL THEN b.coupon ELSE f.coupon END AS coupon,
       CASE WHEN b.order_id IS NOT NULL THEN b.created_at ELSE f.created_at END AS created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.completed_at ELSE f.completed_at END AS completed_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.cancel_reason ELSE f.cancel_reason END AS cancel_reason
FROM k LEFT JOIN order_book b ON b.store_id = k.store_id AND b.order_id = k.order_id
LEFT JOIN f ON f.store_id = k.store_id AND f.order_id = k.order_id
LEFT JOIN l ON l.store_id = k.store_id AND l.order_id = k.order_id
