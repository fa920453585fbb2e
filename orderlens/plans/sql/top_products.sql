-- The ten best-selling products of the calendar 30 days, combo parents left out.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), l AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, i.name, i.quantity, i.total
  FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  WHERE i.category IS NULL OR i.category <> 'combo'
), g AS (
  SELECT product_key, max(name) AS name, sum(quantity) AS quantity, round(sum(total), 2)::DECIMAL(12,2) AS revenue
  FROM l GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_key ASC NULLS LAST))::INT AS rank
FROM g ORDER BY quantity DESC NULLS LAST, product_key ASC NULLS LAST LIMIT 10
