-- One order version per usable web event (live or history).
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill') AND store_id IN (SELECT store_id FROM stores)
), u AS (
  SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj
), v AS (SELECT *, j->>'id' AS order_id FROM u WHERE coalesce(j->>'id', '') <> '')
SELECT event_id, received_at, store_id, order_id, j->'customer'->>'id' AS customer_id, j->>'status' AS status,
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
FROM v
