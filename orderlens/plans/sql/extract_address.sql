-- Address fields of each stored order from its latest web payload with an address object.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill') AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
a AS (
  SELECT store_id, j->>'id' AS order_id, j->'delivery_address' AS d,
         row_number() OVER (PARTITION BY store_id, j->>'id' ORDER BY received_at DESC, event_id DESC) AS k
  FROM u WHERE coalesce(j->>'id', '') <> '' AND json_type(j->'delivery_address') = 'OBJECT'
)
SELECT a.store_id, a.order_id, nullif(trim(d->>'neighborhood'), '') AS neighborhood,
       trim(concat_ws(' ', d->>'street', d->>'complement', d->>'reference', d->>'neighborhood')) AS address_text,
       TRY_CAST(d->>'latitude' AS DECIMAL(10,7)) AS lat, TRY_CAST(d->>'longitude' AS DECIMAL(10,7)) AS lng
FROM a JOIN order_book b ON b.store_id = a.store_id AND b.order_id = a.order_id
WHERE k = 1
