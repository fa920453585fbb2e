-- Mean gap in days between consecutive valid orders of a customer.
WITH v AS (
  SELECT epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY store_id, customer_id ORDER BY created_at)) AS gap
  FROM order_book
  WHERE customer_id IS NOT NULL AND status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
)
SELECT coalesce(round(avg(gap) / 86400000000.0, 1), 0) AS mean_days FROM v WHERE gap IS NOT NULL
