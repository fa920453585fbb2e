-- Today's orders per store against the same weekday of the previous eight weeks up to 20:00 local.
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
