-- Orders of the last 28 days over the 28 before, whole-day and rolling.
WITH v AS (
  SELECT created_at, (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS d FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (
  SELECT 'days' AS basis, count(*) FILTER (WHERE d BETWEEN DATE '2024-07-30' AND DATE '2024-08-26') AS recent,
         count(*) FILTER (WHERE d BETWEEN DATE '2024-07-02' AND DATE '2024-07-29') AS prior FROM v
  UNION ALL
  SELECT 'rolling', count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-30 23:00:00+00'),
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-02 23:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-30 23:00:00+00') FROM v
)
SELECT basis, recent, prior, CASE WHEN prior >= 20 THEN least(1.5, greatest(0.6, recent / prior)) ELSE 1.0 END AS factor FROM c
