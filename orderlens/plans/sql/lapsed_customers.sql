-- The thirty lapsed repeaters with the largest spend.
WITH r AS (
  SELECT store_id, customer_id, count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0)::DECIMAL(12,2) AS spend,
         max(created_at) FILTER (WHERE status <> 'canceled') AS last_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT r.store_id, r.customer_id, d.name, d.phone, r.orders, r.spend,
       floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(r.last_at)) / 86400000000)::INT AS days_absent,
       (row_number() OVER (ORDER BY r.spend DESC, r.store_id, r.customer_id))::INT AS rank
FROM r JOIN diners d USING (store_id, customer_id)
WHERE r.orders >= 2 AND r.last_at < TIMESTAMPTZ '2024-07-28 23:00:00+00'
ORDER BY r.spend DESC, r.store_id, r.customer_id LIMIT 30
