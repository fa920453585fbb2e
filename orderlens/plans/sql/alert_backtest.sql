-- The alert rules at every full local hour, each figure taken from the orders of its own window.
WITH o AS (
  SELECT store_id, status, timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt, timezone('UTC', completed_at) - INTERVAL 3 HOUR AS ct,
         CASE WHEN status IN ('closed', 'delivered') AND completed_at > created_at
              THEN (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 END AS minutes
  FROM order_book WHERE created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), s AS (SELECT DISTINCT store_id FROM order_book),
i AS (
  SELECT s.store_id, t.moment, t.moment::DATE AS d, hour(t.moment) AS h
  FROM s, (SELECT unnest(generate_series(TIMESTAMP '2023-05-01 00:00:00', TIMESTAMP '2024-08-27 20:00:00', INTERVAL 1 HOUR)) AS moment) t
), hd AS (  -- each day of orders, as seen by minute 60 h of the day
  SELECT store_id, lt::DATE AS d, g.h, count(*) FILTER (WHERE status <> 'canceled') AS n, count(*) FILTER (WHERE status = 'canceled') AS c,
         count(*) FILTER (WHERE status <> 'canceled' AND hour(lt) * 60 + minute(lt) > 60 * g.h - 60) AS nh
  FROM o JOIN (SELECT unnest(range(24)) AS h) g ON hour(lt) * 60 + minute(lt) <= 60 * g.h GROUP BY ALL
), td AS (  -- today so far
  SELECT store_id, lt::DATE AS d, g.h, count(*) FILTER (WHERE status <> 'canceled') AS n, count(*) FILTER (WHERE status = 'canceled') AS c
  FROM o JOIN (SELECT unnest(range(24)) AS h) g ON lt <= lt::DATE + to_hours(g.h) GROUP BY ALL
), hist AS (
  SELECT x.store_id, x.d + 7 * w.w AS d, x.h, quantile_cont(x.n, 0.5) AS typical, quantile_cont(x.c, 0.5) AS typical_canceled, count(*) AS samples,
         quantile_cont(x.nh, 0.5) FILTER (WHERE x.nh > 0) AS hour_typical
  FROM hd x, (SELECT unnest(range(1, 9))::INTEGER AS w) w GROUP BY ALL
), hr AS (
  SELECT store_id, moment, count(*) AS last_hour FROM (
    SELECT store_id, unnest(generate_series(date_trunc('hour', lt), date_trunc('hour', lt) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS moment, lt
    FROM o WHERE status <> 'canceled') x
  WHERE lt BETWEEN moment - INTERVAL 1 HOUR AND moment GROUP BY ALL
), m AS (SELECT * FROM o WHERE minutes BETWEEN 1 AND 180),
sn AS (
  SELECT store_id, moment, quantile_cont(minutes, 0.5) AS now_median, count(*) AS now_n FROM (
    SELECT store_id, minutes, ct, unnest(generate_series(date_trunc('hour', ct), date_trunc('hour', ct) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS moment FROM m) x
  WHERE ct BETWEEN moment - INTERVAL 1 HOUR AND moment GROUP BY ALL
), sh AS (
  SELECT store_id, ct::DATE + 7 * w.w AS d, ceil((hour(ct) * 60 + minute(ct)) / 60.0)::INTEGER AS h, quantile_cont(minutes, 0.5) AS typical, count(*) AS n
  FROM m, (SELECT unnest(range(1, 9))::INTEGER AS w) w GROUP BY ALL
), b AS (
  SELECT i.store_id, i.moment, i.d, coalesce(td.n, 0) AS today_valid, coalesce(td.c, 0) AS today_canceled, coalesce(hist.typical, 0) AS typical,
         coalesce(hist.typical_canceled, 0) AS typical_canceled, coalesce(hist.samples, 0) AS samples,
         coalesce(hist.hour_typical, 0) AS hour_typical, coalesce(hr.last_hour, 0) AS last_hour,
         sn.now_median, sn.now_n, sh.typical AS service_typical, sh.n AS hist_n
  FROM i LEFT JOIN td USING (store_id, d, h) LEFT JOIN hist USING (store_id, d, h) LEFT JOIN hr USING (store_id, moment)
         LEFT JOIN sn USING (store_id, moment) LEFT JOIN sh USING (store_id, d, h)
), r AS (
  SELECT store_id, moment, d, 'silence' AS rule, hour_typical >= 3 AND last_hour = 0 AS fired FROM b
  UNION ALL SELECT store_id, moment, d, 'slow_day', samples >= 4 AND typical >= 8 AND today_valid < 0.6 * typical FROM b
  UNION ALL SELECT store_id, moment, d, 'cancellations', today_canceled >= 3 AND today_canceled >= 3 * greatest(typical_canceled, 0.5) FROM b
  UNION ALL SELECT store_id, moment, d, 'slow_service', now_n >= 3 AND hist_n >= 4 AND service_typical >= 15 AND now_median >= 1.4 * service_typical FROM b
  UNION ALL SELECT store_id, moment, d, 'great_day', samples >= 4 AND typical >= 5 AND today_valid >= 1.5 * typical FROM b
)
SELECT store_id, rule, count(*) FILTER (WHERE fired) AS hours, count(DISTINCT d) FILTER (WHERE fired) AS days,
       (max(moment) FILTER (WHERE fired) + INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS last_fired
FROM r GROUP BY store_id, rule
