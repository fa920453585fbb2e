-- Cost of goods of this month's valid orders, without aliases.
WITH o AS (
  SELECT store_id, order_id FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-08-01 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), a AS (
  SELECT coalesce(sum(i.quantity * c.cost), 0)::DOUBLE AS known,
         coalesce(sum(i.total) FILTER (WHERE c.cost IS NOT NULL), 0)::DOUBLE AS costed_revenue,
         coalesce(sum(i.total), 0)::DOUBLE AS item_revenue
  FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_costs c ON c.product = lower(trim(i.name))
)
SELECT known, costed_revenue, item_revenue,
       CASE WHEN costed_revenue <> 0 THEN known + (item_revenue - costed_revenue) * known / costed_revenue ELSE known END AS cogs,
       CASE WHEN item_revenue <> 0 THEN 100.0 * costed_revenue / item_revenue ELSE 0 END AS coverage_pct
FROM a
