-- The order book after applying the usable POS sale versions.
WITH pv AS (
  WITH e AS (
    SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
    FROM feed_events f WHERE kind = 'pos' AND store_id IN (SELECT store_id FROM stores)
  ), u AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
  v AS (SELECT *, j->>'id_sale' AS order_id FROM u WHERE coalesce(j->>'id_sale', '') <> '')
  SELECT v.event_id, v.received_at, v.store_id, v.order_id, j->'customer'->>'id_customer' AS customer_id,
         CASE WHEN j->>'canceled' = 'S' THEN 'canceled' ELSE 'closed' END AS status,
         CASE trim(j->>'id_sale_type') WHEN '1' THEN 'delivery' WHEN '2' THEN 'takeout' WHEN '3' THEN 'dine_in' ELSE 'delivery' END AS order_type,
         coalesce(nullif(lower(j->'partner_sale'->>'desc_partner_sale'), ''), 'proprio') AS channel,
         coalesce(TRY_CAST(j->>'total_amount_items' AS DECIMAL(12,2)), 0) AS subtotal,
         coalesce(TRY_CAST(j->'delivery'->>'delivery_fee' AS DECIMAL(12,2)), 0) AS delivery_fee,
         coalesce(TRY_CAST(j->>'total_discount' AS DECIMAL(12,2)), 0) AS discount,
         coalesce(TRY_CAST(j->>'total_amount' AS DECIMAL(12,2)), 0) AS total,
         j->'payments'->0->>'desc_store_payment_type' AS payment_method,
         left(j->>'discount_coupon', 50) AS coupon,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'created_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'created_at')
                       ELSE trim(j->>'created_at') || 'Z' END AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'updated_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'updated_at')
                       ELSE trim(j->>'updated_at') || 'Z' END AS TIMESTAMPTZ) AS completed_at,
         CASE WHEN j->>'canceled' = 'S' THEN left(j->>'discount_reason', 500) END AS cancel_reason,
         j->'delivery'->>'district' AS neighborhood, s.brand, s.unit
  FROM v JOIN stores s ON s.store_id = v.store_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS fk,
            row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at DESC, event_id DESC) AS lk
  FROM pv
), f AS (SELECT * FROM r WHERE fk = 1), l AS (SELECT * FROM r WHERE lk = 1),
k AS (SELECT store_id, order_id FROM order_book UNION SELECT store_id, order_id FROM pv)
SELECT k.store_id, k.order_id,
       CASE WHEN b.order_id IS NOT NULL THEN b.customer_id ELSE f.customer_id END AS customer_id,
       CASE WHEN l.order_id IS NOT NULL THEN l.status ELSE b.status END AS status,
       CASE WHEN b.order_id IS NOT NULL THEN b.order_type ELSE f.order_type END AS order_type,
       CASE WHEN b.order_id IS NOT NULL THEN b.channel ELSE f.channel END AS channel,
       CASE WHEN b.order_id IS NOT NULL THEN b.subtotal ELSE f.subtotal END AS subtotal,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivery_fee ELSE f.delivery_fee END AS delivery_fee,
       CASE WHEN b.order_id IS NOT NULL THEN b.discount ELSE f.discount END AS discount,
       CASE WHEN l.order_id IS NOT NULL THEN l.total ELSE b.total END AS total,
       CASE WHEN b.order_id IS NOT NULL THEN b.payment_method ELSE f.payment_method END AS payment_method,
       CASE WHEN b.order_id IS NOT NULL THEN b.coupon ELSE f.coupon END AS coupon,
       CASE WHEN b.order_id IS NOT NULL THEN b.created_at ELSE f.created_at END AS created_at,
       CASE WHEN l.order_id IS NOT NULL THEN l.completed_at ELSE b.completed_at END AS completed_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.cancel_reason ELSE f.cancel_reason END AS cancel_reason,
       CASE WHEN b.order_id IS NOT NULL THEN b.neighborhood ELSE f.neighborhood END AS neighborhood,
       CASE WHEN b.order_id IS NOT NULL THEN b.brand ELSE f.brand END AS brand,
       CASE WHEN b.order_id IS NOT NULL THEN b.unit ELSE f.unit END AS unit
FROM k LEFT JOIN order_book b ON b.store_id = k.store_id AND b.order_id = k.order_id
LEFT JOIN f ON f.store_id = k.store_id AND f.order_id = k.order_id
LEFT JOIN l ON l.store_id = k.store_id AND l.order_id = k.order_id
