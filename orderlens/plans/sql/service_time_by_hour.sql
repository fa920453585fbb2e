-- Median service minutes per local creation hour with at least five measurable orders.
WITH m AS (
  SELECT hour(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS hour, (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT hour::INT AS hour, round(quantile_cont(minutes, 0.5), 0) AS median_min, count(*) AS orders
FROM m WHERE minutes BETWEEN 1 AND 180 GROUP BY 1 HAVING count(*) >= 5
