-- Alert rules evaluated per store over the per-store baselines, with each store's status.
WITH vol AS (
WITH o AS (
  SELECT store_id, status, timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt FROM order_book
  WHERE created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), d AS (
  SELECT store_id, lt::DATE AS d, count(*) FILTER (WHERE status <> 'canceled') AS n, count(*) FILTER (WHERE status = 'canceled') AS c
  FROM o
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30',
                     DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20', DATE '2024-08-27')
    AND hour(lt) * 60 + minute(lt) <= 1200
  GROUP BY 1, 2
)
SELECT store_id,
       coalesce(sum(n) FILTER (WHERE d = DATE '2024-08-27'), 0)::BIGINT AS today_valid,
       coalesce(sum(c) FILTER (WHERE d = DATE '2024-08-27'), 0)::BIGINT AS today_canceled,
       coalesce(quantile_cont(n, 0.5) FILTER (WHERE d <> DATE '2024-08-27'), 0) AS typical,
       coalesce(quantile_cont(c, 0.5) FILTER (WHERE d <> DATE '2024-08-27'), 0) AS typical_canceled,
       count(*) FILTER (WHERE d <> DATE '2024-08-27') AS samples
FROM d GROUP BY store_id
), hv AS (
  SELECT store_id, created_at, timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt FROM order_book
  WHERE status <> 'canceled' AND created_at >= TIMESTAMPTZ '2024-07-02 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), hd AS (
  SELECT store_id, lt::DATE AS d, count(*) AS n FROM hv
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30', DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20') AND hour(lt) * 60 + minute(lt) > 1140 AND hour(lt) * 60 + minute(lt) <= 1200
  GROUP BY 1, 2
), hour AS (
  SELECT l.store_id, l.last_hour, coalesce(t.typical, 0) AS hour_typical
  FROM (SELECT store_id, count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-08-27 22:00:00+00') AS last_hour FROM hv GROUP BY 1) l
  LEFT JOIN (SELECT store_id, quantile_cont(n, 0.5) AS typical FROM hd GROUP BY 1) t USING (store_id)
), fresh AS (
  SELECT store_id, round((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(max(received_at))) / 60000000.0)::BIGINT AS fresh_minutes
  FROM feed_events WHERE received_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00' GROUP BY 1
), sm AS (
  SELECT store_id, completed_at, timezone('UTC', completed_at) - INTERVAL 3 HOUR AS lt,
         (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at
    AND completed_at >= TIMESTAMPTZ '2024-07-02 03:00:00+00' AND completed_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), st AS (
  SELECT store_id, CASE WHEN completed_at >= TIMESTAMPTZ '2024-08-27 22:00:00+00' THEN 'now'
                        WHEN lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30', DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20') AND hour(lt) * 60 + minute(lt) > 1140 AND hour(lt) * 60 + minute(lt) <= 1200 THEN 'hist' END AS slot,
         minutes
  FROM sm WHERE minutes BETWEEN 1 AND 180
), svc AS (
  SELECT store_id, quantile_cont(minutes, 0.5) FILTER (WHERE slot = 'now') AS now_median, count(*) FILTER (WHERE slot = 'now') AS now_n,
         quantile_cont(minutes, 0.5) FILTER (WHERE slot = 'hist') AS service_typical, count(*) FILTER (WHERE slot = 'hist') AS hist_n
  FROM st WHERE slot IS NOT NULL GROUP BY 1
), k AS (SELECT store_id FROM stores), b AS (
  SELECT k.store_id, vol.today_valid, vol.today_canceled, vol.typical, vol.typical_canceled, vol.samples, hour.last_hour, hour.hour_typical,
         fresh.fresh_minutes, svc.now_median, coalesce(svc.now_n, 0) AS now_n, svc.service_typical, coalesce(svc.hist_n, 0) AS hist_n
  FROM k LEFT JOIN vol USING (store_id) LEFT JOIN hour USING (store_id) LEFT JOIN fresh USING (store_id) LEFT JOIN svc USING (store_id)
), r AS (
  SELECT store_id, 'feed_stalled' AS rule, 'critical' AS level, coalesce(fresh_minutes > 45 AND hour_typical >= 2, false) AS fired FROM b
  UNION ALL SELECT store_id, 'silence', 'critical', NOT coalesce(fresh_minutes > 45 AND hour_typical >= 2, false)
      AND coalesce(hour_typical >= 3 AND last_hour = 0, false) FROM b
  UNION ALL SELECT store_id, 'slow_day', 'warning', coalesce(samples >= 4 AND typical >= 8 AND today_valid < 0.6 * typical, false) FROM b
  UNION ALL SELECT store_id, 'cancellations', 'warning', coalesce(today_canceled >= 3 AND today_canceled >= 3 * greatest(typical_canceled, 0.5), false) FROM b
  UNION ALL SELECT store_id, 'slow_service', 'warning', coalesce(now_n >= 3 AND hist_n >= 4 AND service_typical >= 15 AND now_median >= 1.4 * service_typical, false) FROM b
  UNION ALL SELECT store_id, 'great_day', 'good', coalesce(samples >= 4 AND typical >= 5 AND today_valid >= 1.5 * typical, false) FROM b
), s AS (
  SELECT store_id, CASE WHEN bool_or(fired AND level = 'critical') THEN 'critical' WHEN bool_or(fired AND level = 'warning') THEN 'warning'
                        WHEN bool_or(fired AND level = 'good') THEN 'good' ELSE 'ok' END AS status FROM r GROUP BY 1
)
SELECT r.store_id, r.rule, r.level, s.status FROM r JOIN s USING (store_id) WHERE r.fired
UNION ALL SELECT store_id, NULL, NULL, status FROM s WHERE status = 'ok'
