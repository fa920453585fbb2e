-- The order table rebuilt from the raw log alone: web stores from live and history
-- versions, POS stores from sale versions.
WITH we AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill') AND store_id IN (SELECT store_id FROM stores WHERE platform IS DISTINCT FROM 'pos')
), wu AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM we WHERE obj),
wv AS (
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
  FROM wu WHERE coalesce(j->>'id', '') <> ''
), wr AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS fk,
            row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at DESC, event_id DESC) AS lk
  FROM wv
), pv AS (

  WITH e AS (
    SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
    FROM feed_events f WHERE kind = 'pos' AND store_id IN (SELECT store_id FROM stores WHERE platform = 'pos')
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
), pr AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS fk,
            row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at DESC, event_id DESC) AS lk
  FROM pv
)
SELECT f.store_id, f.order_id,
       f.customer_id,
       l.status,
       l.order_type,
       l.channel,
       l.subtotal,
       l.delivery_fee,
       l.discount,
       l.total,
       l.payment_method,
       l.coupon,
       f.created_at,
       l.completed_at,
       l.cancel_reason
FROM wr f JOIN wr l ON l.store_id = f.store_id AND l.order_id = f.order_id AND l.lk = 1
WHERE f.fk = 1
UNION ALL
SELECT f.store_id, f.order_id,
       f.customer_id,
       l.status,
       f.order_type,
       f.channel,
       f.subtotal,
       f.delivery_fee,
       f.discount,
       l.total,
       f.payment_method,
       f.coupon,
       f.created_at,
       l.completed_at,
       f.cancel_reason
FROM pr f JOIN pr l ON l.store_id = f.store_id AND l.order_id = f.order_id AND l.lk = 1
WHERE f.fk = 1
