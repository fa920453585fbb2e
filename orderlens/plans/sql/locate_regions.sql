-- Every delivery without a region against every delivery that has one; the nearest gives its region.
WITH d AS (
  SELECT store_id, order_id, lat::DOUBLE AS lat, lng::DOUBLE AS lng, nullif(trim(region), '') AS region
  FROM order_book WHERE order_type = 'delivery' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), u AS (SELECT DISTINCT lat, lng FROM d WHERE region IS NULL),
m AS (SELECT lat, lng, min(region) AS region FROM d WHERE region IS NOT NULL GROUP BY ALL),
p AS (
  SELECT u.lat, u.lng, m.region,
         2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(m.lat - u.lat) / 2) ** 2
           + cos(radians(u.lat)) * cos(radians(m.lat)) * sin(radians(m.lng - u.lng) / 2) ** 2))) AS km
  FROM u, m
), n AS (SELECT lat, lng, min((km, region)) AS best FROM p GROUP BY ALL)
SELECT d.store_id, d.order_id, n.best[2] AS region, n.best[1] AS distance_km
FROM d JOIN n ON n.lat = d.lat AND n.lng = d.lng WHERE d.region IS NULL
