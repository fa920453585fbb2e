-- What each coupon gives away, and the first, won-back and repeat orders that it goes with.
WITH o AS (
  SELECT store_id, customer_id, order_id, created_at, discount, total, CASE WHEN trim(coupon) <> '' THEN coupon END AS coupon
  FROM order_book WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), r AS (
  SELECT *, customer_id IS NOT NULL AND store_id IS NOT NULL AS known,
         epoch_us(created_at) - epoch_us(lag(created_at) OVER w) AS before_us,
         epoch_us(lead(created_at) OVER w) - epoch_us(created_at) AS after_us,
         epoch_us(created_at) <= epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - 2592000000000 AS matured
  FROM o WINDOW w AS (PARTITION BY store_id, customer_id ORDER BY created_at, order_id)
)
SELECT coupon, count(*) AS orders, coalesce(sum(discount), 0)::DECIMAL(14,2) AS discount,
       coalesce(sum(total), 0)::DECIMAL(14,2) AS revenue,
       count(*) FILTER (WHERE known AND before_us IS NULL) AS first_orders,
       count(*) FILTER (WHERE known AND before_us > 2592000000000) AS won_back,
       count(*) FILTER (WHERE known AND matured) AS matured,
       count(*) FILTER (WHERE known AND matured AND after_us <= 2592000000000) AS returned
FROM r GROUP BY coupon
