-- Per store and local day: valid orders, revenue, ticket, cancellations and median service minutes.
SELECT store_id, (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS day,
       count(*) FILTER (WHERE status <> 'canceled') AS valid_orders,
       round(coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0), 2)::DECIMAL(12,2) AS revenue,
       -- mean total to the cent, half away from zero, in exact integer cents
       (CASE WHEN count(total) FILTER (WHERE status <> 'canceled') > 0 THEN
          sign(sum(total) FILTER (WHERE status <> 'canceled'))
          * ((2 * abs(sum(total * 100) FILTER (WHERE status <> 'canceled'))::HUGEINT + count(total) FILTER (WHERE status <> 'canceled'))
             // (2 * count(total) FILTER (WHERE status <> 'canceled'))) / 100.0 END)::DECIMAL(12,2) AS ticket,
       count(*) FILTER (WHERE status = 'canceled') AS canceled, count(*) AS all_orders,
       quantile_cont((epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0, 0.5) FILTER (
         WHERE status IN ('closed', 'delivered') AND completed_at > created_at
           AND (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 BETWEEN 1 AND 180) AS median_min
FROM order_book WHERE created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
GROUP BY 1, 2
