-- Orders per active date and ticket, weekend (Fri-Sun) against midweek.
WITH w AS (
  SELECT timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt, total FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT CASE WHEN dayofweek(lt) IN (5, 6, 0) THEN 'weekend' ELSE 'midweek' END AS "group",
       round(count(*) / count(DISTINCT lt::DATE), 1) AS orders_per_day, round(avg(total), 2)::DECIMAL(12,2) AS ticket
FROM w GROUP BY 1
