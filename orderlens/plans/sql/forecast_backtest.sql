-- The order forecast of every store and past day against the orders that came.
WITH d AS (
  SELECT store_id, ((created_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR)::DATE AS day, count(*) AS n
  FROM order_book WHERE status <> 'canceled' AND created_at IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT s.store_id, r.day::DATE AS day FROM (SELECT DISTINCT store_id FROM d) s,
       (SELECT unnest(generate_series((SELECT min(day) FROM d)::TIMESTAMP, TIMESTAMP '2024-08-26', INTERVAL 1 DAY)) AS day) r
), f AS (
  SELECT t.store_id, t.day, median(d.n) FILTER (WHERE dayofweek(d.day) = dayofweek(t.day)) AS med,
         coalesce(sum(d.n) FILTER (WHERE d.day >= t.day - 29), 0) AS recent, coalesce(sum(d.n) FILTER (WHERE d.day < t.day - 29), 0) AS prior
  FROM t JOIN d ON d.store_id = t.store_id AND d.day BETWEEN t.day - 57 AND t.day - 2 GROUP BY 1, 2
), x AS (
  SELECT f.store_id, coalesce(d.n, 0) AS actual,
         med * CASE WHEN prior >= 20 THEN least(1.5, greatest(0.6, recent::DOUBLE / prior)) ELSE 1 END AS forecast
  FROM f LEFT JOIN d ON d.store_id = f.store_id AND d.day = f.day WHERE med IS NOT NULL
)
SELECT store_id, count(*) AS days, sum(actual)::BIGINT AS actual, sum(forecast) AS forecast, sum(abs(forecast - actual)) AS abs_error,
       100 * sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS error_pct
FROM x GROUP BY 1
