-- Best sellers without a cost (rank order) and the number of stale costs.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), l AS (
  SELECT i.* FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  LEFT JOIN product_costs c ON c.product = coalesce(a.canonical, lower(trim(i.name)))
  WHERE c.product IS NULL
), g AS (
  SELECT lower(trim(name)) AS name_key, max(name) AS name, sum(quantity) AS quantity FROM l GROUP BY 1
),
top AS (
SELECT *, (row_number() OVER (ORDER BY quantity DESC NULLS LAST, name_key ASC NULLS LAST))::INT AS rank
FROM g ORDER BY quantity DESC NULLS LAST, name_key ASC NULLS LAST LIMIT 10
)
SELECT coalesce((SELECT list(name ORDER BY rank) FROM top), []) AS uncosted,
       (SELECT count(*) FILTER (WHERE updated_at < TIMESTAMPTZ '2024-06-28 23:00:00+00') FROM product_costs) AS stale,
       coalesce((SELECT count(*) FROM top), 0) > 0
         OR (SELECT count(*) FILTER (WHERE updated_at < TIMESTAMPTZ '2024-06-28 23:00:00+00') FROM product_costs) > 0 AS send
