-- Every received payload verbatim with its local arrival date.
SELECT event_id, store_id, kind, payload, received_at, (timezone('UTC', received_at) - INTERVAL 3 HOUR)::DATE AS received_date
FROM feed_events
