-- Interpolated median and P90 service minutes per order type over measurable orders.
WITH m AS (
  SELECT order_type, (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT order_type, round(quantile_cont(minutes, 0.5), 0) AS median_min, round(quantile_cont(minutes, 0.9), 0) AS p90_min,
       count(*) AS orders
FROM m WHERE minutes BETWEEN 1 AND 180 GROUP BY 1
