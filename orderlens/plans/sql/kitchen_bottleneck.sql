-- Volume-weighted median minutes of peak hours against off-peak hours.
WITH m AS (
  SELECT hour(timezone('UTC', created_at) - INTERVAL 3 HOUR) AS hour, (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (
  SELECT hour, round(quantile_cont(minutes, 0.5), 0) AS med, count(*) AS orders FROM m WHERE minutes BETWEEN 1 AND 180
  GROUP BY 1 HAVING count(*) >= 5
), t AS (SELECT *, orders >= 0.6 * max(orders) OVER () AS peak FROM h),
a AS (
  SELECT count(*) AS hours, count(*) FILTER (WHERE peak) AS np, count(*) FILTER (WHERE NOT peak) AS no,
         sum(med * orders) FILTER (WHERE peak) / greatest(sum(orders) FILTER (WHERE peak), 1) AS peak_min,
         sum(med * orders) FILTER (WHERE NOT peak) / greatest(sum(orders) FILTER (WHERE NOT peak), 1) AS off_min
  FROM t
)
SELECT peak_min, off_min, 100.0 * (peak_min - off_min) / off_min AS slowdown_pct, 100.0 * (peak_min - off_min) / off_min >= 15 AS bottleneck
FROM a WHERE hours >= 3 AND np > 0 AND no > 0
