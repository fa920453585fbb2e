-- Order documents received from 1 to 27 August 2024, local time.
SELECT event_id, CASE kind WHEN 'pos' THEN 'pos_sales' WHEN 'pos_items' THEN 'pos_items' ELSE 'web_orders' END AS feed,
       store_id, payload, received_at, ((received_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR)::DATE AS received_date
FROM feed_events
WHERE kind IN ('polling', 'backfill', 'pos', 'pos_items')
  AND ((received_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR)::DATE BETWEEN DATE '2024-08-01' AND DATE '2024-08-27'
