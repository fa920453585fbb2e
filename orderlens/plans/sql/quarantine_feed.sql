-- Unusable feed events with the first reason that applies.
WITH e AS (
  SELECT f.*, s.store_id IS NOT NULL AS known,
         json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' AS obj,
         CASE WHEN NOT json_valid(payload) THEN NULL
              WHEN kind IN ('polling', 'backfill') THEN payload->>'id'
              WHEN kind IN ('pos', 'pos_items') THEN payload->>'id_sale' END AS ref
  FROM feed_events f LEFT JOIN stores s ON s.store_id = f.store_id
)
SELECT event_id, store_id, kind,
       CASE WHEN kind IN ('polling', 'backfill', 'pos', 'pos_items') AND NOT known THEN 'unknown_store'
            WHEN NOT obj THEN 'bad_payload'
            WHEN kind IN ('polling', 'backfill', 'pos', 'pos_items') AND coalesce(ref, '') = '' THEN 'no_order_id' END AS reason
FROM e
WHERE (kind IN ('polling', 'backfill', 'pos', 'pos_items') AND NOT known) OR NOT obj
   OR (kind IN ('polling', 'backfill', 'pos', 'pos_items') AND coalesce(ref, '') = '')
