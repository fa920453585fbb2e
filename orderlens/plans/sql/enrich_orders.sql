-- Brand, address fields, region and unit of every stored order from the current rules.
WITH e AS (
  SELECT f.*, json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj
  FROM feed_events f WHERE kind IN ('polling', 'backfill') AND store_id IN (SELECT store_id FROM stores)
), u AS (SELECT event_id, received_at, store_id, CASE WHEN obj THEN payload::JSON END AS j FROM e WHERE obj),
a AS (
  SELECT store_id, j->>'id' AS order_id, j->'delivery_address' AS d,
         row_number() OVER (PARTITION BY store_id, j->>'id' ORDER BY received_at DESC, event_id DESC) AS k
  FROM u WHERE coalesce(j->>'id', '') <> '' AND json_type(j->'delivery_address') = 'OBJECT'
),
addr AS (
SELECT a.store_id, a.order_id, nullif(trim(d->>'neighborhood'), '') AS neighborhood,
       trim(concat_ws(' ', d->>'street', d->>'complement', d->>'reference', d->>'neighborhood')) AS address_text,
       TRY_CAST(d->>'latitude' AS DECIMAL(10,7)) AS lat, TRY_CAST(d->>'longitude' AS DECIMAL(10,7)) AS lng
FROM a JOIN order_book b ON b.store_id = a.store_id AND b.order_id = a.order_id
WHERE k = 1
), bm AS (
  SELECT i.store_id, i.order_id, r.brand, r.pattern,
         row_number() OVER (PARTITION BY i.store_id, i.order_id ORDER BY length(r.pattern) DESC, r.brand, r.pattern) AS k
  FROM order_lines i JOIN brand_rules r ON i.name ILIKE r.pattern
)
, picked AS (
  SELECT o.store_id, o.order_id, o.unit,
         CASE WHEN x.order_id IS NOT NULL THEN x.neighborhood ELSE o.neighborhood END AS neighborhood,
         CASE WHEN x.order_id IS NOT NULL THEN x.address_text ELSE o.address_text END AS address_text,
         CASE WHEN x.order_id IS NOT NULL THEN x.lat ELSE o.lat END AS lat,
         CASE WHEN x.order_id IS NOT NULL THEN x.lng ELSE o.lng END AS lng
  FROM order_book o LEFT JOIN addr x ON x.store_id = o.store_id AND x.order_id = o.order_id
), rm AS (
  SELECT p.store_id, p.order_id, r.region,
         row_number() OVER (PARTITION BY p.store_id, p.order_id ORDER BY length(r.pattern) DESC, r.pattern) AS k
  FROM picked p JOIN region_rules r ON p.address_text ILIKE r.pattern
)
SELECT p.store_id, p.order_id, coalesce(bm.brand, s.brand) AS brand, coalesce(p.unit, s.unit) AS unit, p.neighborhood,
       p.address_text, rm.region, p.lat, p.lng
FROM picked p
LEFT JOIN bm ON bm.store_id = p.store_id AND bm.order_id = p.order_id AND bm.k = 1
LEFT JOIN rm ON rm.store_id = p.store_id AND rm.order_id = p.order_id AND rm.k = 1
LEFT JOIN stores s ON s.store_id = p.store_id
