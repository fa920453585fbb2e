-- One order version per usable POS sale event, codes translated.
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
