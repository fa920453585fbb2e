-- Products with at least 8 units in 56 days and no sale for 10 days or more.
WITH o AS (
  SELECT store_id, order_id, created_at FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-02 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, max(i.name) AS name, sum(i.quantity) AS units,
         max(o.created_at) AS last_at
  FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1
)
SELECT product_key, name, units AS units_56d,
       floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(last_at)) / 86400000000)::INT AS days_idle
FROM g WHERE units >= 8 AND floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(last_at)) / 86400000000) >= 10
