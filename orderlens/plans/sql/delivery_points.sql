-- The latest 3,000 delivered-to coordinates of the rolling 90 days and their bounding box.
WITH p AS (
  SELECT store_id, order_id, lat, lng, total FROM order_book
  WHERE status <> 'canceled' AND order_type = 'delivery' AND lat IS NOT NULL AND lng IS NOT NULL
    AND created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  ORDER BY created_at DESC, store_id, order_id LIMIT 3000
)
SELECT *, min(lat) OVER () AS min_lat, max(lat) OVER () AS max_lat, min(lng) OVER () AS min_lng, max(lng) OVER () AS max_lng FROM p
