-- Alert rules over the four baselines at the report instant, with the overall status.
WITH v AS (
WITH o AS (
  SELECT status, (timezone('UTC', created_at) - INTERVAL 3 HOUR) AS lt FROM order_book
  WHERE created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (
  SELECT lt::DATE AS d, count(*) FILTER (WHERE status <> 'canceled') AS n, count(*) FILTER (WHERE status = 'canceled') AS c
  FROM o
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30',
                     DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20')
    AND hour(lt) * 60 + minute(lt) <= 1200
  GROUP BY 1
), t AS (
  SELECT count(*) FILTER (WHERE status <> 'canceled') AS today_valid, count(*) FILTER (WHERE status = 'canceled') AS today_canceled
  FROM o WHERE lt::DATE = DATE '2024-08-27'
)
SELECT today_valid, today_canceled, coalesce((SELECT quantile_cont(n, 0.5) FROM h), 0) AS typical,
       coalesce((SELECT quantile_cont(c, 0.5) FROM h), 0) AS typical_canceled, (SELECT count(*) FROM h) AS samples
FROM t
), h AS (
WITH v AS (
  SELECT created_at, timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (
  SELECT lt::DATE AS d, count(*) AS n FROM v
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30',
                     DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20')
    AND hour(lt) * 60 + minute(lt) > 1140 AND hour(lt) * 60 + minute(lt) <= 1200
  GROUP BY 1
)
SELECT (SELECT count(*) FROM v WHERE created_at >= TIMESTAMPTZ '2024-08-27 22:00:00+00') AS last_hour,
       coalesce((SELECT quantile_cont(n, 0.5) FROM h), 0) AS typical
), f AS (
SELECT round((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(max(received_at))) / 60000000.0)::BIGINT AS minutes
FROM feed_events WHERE received_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), s AS (
WITH m AS (
  SELECT completed_at, timezone('UTC', completed_at) - INTERVAL 3 HOUR AS lt,
         (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at AND completed_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), ok AS (SELECT * FROM m WHERE minutes BETWEEN 1 AND 180),
now AS (SELECT minutes FROM ok WHERE completed_at >= TIMESTAMPTZ '2024-08-27 22:00:00+00'),
hist AS (
  SELECT minutes FROM ok
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30',
                     DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20')
    AND hour(lt) * 60 + minute(lt) > 1140 AND hour(lt) * 60 + minute(lt) <= 1200
)
SELECT (SELECT quantile_cont(minutes, 0.5) FROM now) AS now_median, (SELECT count(*) FROM now) AS now_n,
       (SELECT quantile_cont(minutes, 0.5) FROM hist) AS typical, (SELECT count(*) FROM hist) AS hist_n
), b AS (
  SELECT v.today_valid, v.today_canceled, v.typical, v.typical_canceled, v.samples, h.last_hour, h.typical AS hour_typical,
         f.minutes AS fresh_minutes, s.now_median, s.now_n, s.typical AS service_typical, s.hist_n
  FROM v, h, f, s
), r AS (
  SELECT 1 AS o, 'feed_stalled' AS rule, 'critical' AS level, coalesce(fresh_minutes > 45 AND hour_typical >= 2, false) AS fired FROM b
  UNION ALL SELECT 2, 'silence', 'critical', NOT coalesce(fresh_minutes > 45 AND hour_typical >= 2, false)
      AND coalesce(hour_typical >= 3 AND last_hour = 0, false) FROM b
  UNION ALL SELECT 3, 'slow_day', 'warning', coalesce(samples >= 4 AND typical >= 8 AND today_valid < 0.6 * typical, false) FROM b
  UNION ALL SELECT 4, 'cancellations', 'warning', coalesce(today_canceled >= 3 AND today_canceled >= 3 * greatest(typical_canceled, 0.5), false) FROM b
  UNION ALL SELECT 5, 'slow_service', 'warning', coalesce(now_n >= 3 AND hist_n >= 4 AND service_typical >= 15 AND now_median >= 1.4 * service_typical, false) FROM b
  UNION ALL SELECT 6, 'great_day', 'good', coalesce(samples >= 4 AND typical >= 5 AND today_valid >= 1.5 * typical, false) FROM b
), st AS (
  SELECT CASE WHEN bool_or(fired AND level = 'critical') THEN 'critical' WHEN bool_or(fired AND level = 'warning') THEN 'warning'
              WHEN bool_or(fired AND level = 'good') THEN 'good' ELSE 'ok' END AS status FROM r
)
SELECT rule, level, status FROM r, st WHERE fired
UNION ALL SELECT NULL, NULL, status FROM st WHERE status = 'ok'
