-- Today's orders against the same weekday of the previous eight weeks up to 20:00 local.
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
