-- Eight-line profit and loss of this month (tax 6 %, 7.00 per delivery).
WITH o AS (
  SELECT o.*, f.commission_pct FROM order_book o LEFT JOIN channel_fees f ON f.channel = o.channel
  WHERE o.status <> 'canceled' AND o.created_at >= TIMESTAMPTZ '2024-08-01 03:00:00+00' AND o.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (
  SELECT coalesce(sum(i.quantity * k.cost), 0)::DOUBLE AS known,
         coalesce(sum(i.total) FILTER (WHERE k.cost IS NOT NULL), 0)::DOUBLE AS cr, coalesce(sum(i.total), 0)::DOUBLE AS ir
  FROM order_lines i JOIN o USING (store_id, order_id) LEFT JOIN product_costs k ON k.product = lower(trim(i.name))
), f AS (
  SELECT coalesce(sum(total), 0)::DOUBLE AS revenue, coalesce(sum(discount), 0)::DOUBLE AS discounts,
         coalesce(sum(total * coalesce(commission_pct, 0) * 0.01), 0)::DOUBLE AS commissions,
         (count(*) FILTER (WHERE order_type = 'delivery') * 7.0)::DOUBLE AS delivery
  FROM o
), x AS (
  SELECT f.*, revenue * 6 / 100 AS tax, CASE WHEN cr <> 0 THEN known + (ir - cr) * known / cr ELSE known END AS cogs FROM f, c
)
SELECT * FROM (
  SELECT 1 AS line, 'gross_sales' AS item, revenue + discounts AS value FROM x UNION ALL
  SELECT 2, 'discounts', discounts FROM x UNION ALL SELECT 3, 'revenue', revenue FROM x UNION ALL
  SELECT 4, 'commissions', commissions FROM x UNION ALL SELECT 5, 'tax', tax FROM x UNION ALL
  SELECT 6, 'cogs', cogs FROM x UNION ALL SELECT 7, 'delivery', delivery FROM x UNION ALL
  SELECT 8, 'profit', revenue - commissions - tax - cogs - delivery FROM x
)
