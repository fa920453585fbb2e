-- The fifteen customers with the largest spend, with contact data.
WITH r AS (
  SELECT store_id, customer_id, count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0)::DECIMAL(12,2) AS spend,
         max(created_at) FILTER (WHERE status <> 'canceled') AS last_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
)
SELECT r.store_id, r.customer_id, d.name, d.phone,
       CASE WHEN regexp_full_match(d.phone, '[0-9]{11}')
            THEN '(' || d.phone[1:2] || ') ' || d.phone[3:7] || '-' || d.phone[8:11] ELSE d.phone END AS phone_display,
       r.orders, r.spend, (timezone('UTC', r.last_at) - INTERVAL 3 HOUR)::DATE AS last_day,
       (row_number() OVER (ORDER BY r.spend DESC, r.store_id, r.customer_id))::INT AS rank
FROM r JOIN diners d USING (store_id, customer_id)
ORDER BY r.spend DESC, r.store_id, r.customer_id LIMIT 15
