-- Valid orders of the last hour against the same hour of the previous eight Tuesdays.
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
