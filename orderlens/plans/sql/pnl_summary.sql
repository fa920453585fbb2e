-- Month profit summary with coverage and fee warnings (tax 6 %, 7.00 per delivery).
WITH o AS (
  SELECT o.*, f.commission_pct, f.channel AS fee_channel FROM order_book o LEFT JOIN channel_fees f ON f.channel = o.channel
  WHERE o.status <> 'canceled' AND o.created_at >= TIMESTAMPTZ '2024-08-01 03:00:00+00' AND o.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), c AS (
  SELECT coalesce(sum(i.quantity * k.cost), 0)::DOUBLE AS known,
         coalesce(sum(i.total) FILTER (WHERE k.cost IS NOT NULL), 0)::DOUBLE AS cr, coalesce(sum(i.total), 0)::DOUBLE AS ir
  FROM order_lines i JOIN o USING (store_id, order_id) LEFT JOIN product_costs k ON k.product = lower(trim(i.name))
), f AS (
  SELECT coalesce(sum(total), 0)::DOUBLE AS revenue, coalesce(sum(total * coalesce(commission_pct, 0) * 0.01), 0)::DOUBLE AS commissions,
         (count(*) FILTER (WHERE order_type = 'delivery') * 7.0)::DOUBLE AS delivery, count(*) AS orders,
         coalesce(sum(total) FILTER (WHERE channel IS NOT NULL AND fee_channel IS NULL), 0)::DOUBLE AS revenue_without_fee
  FROM o
), x AS (
  SELECT f.*, revenue - commissions - revenue * 6 / 100 - CASE WHEN cr <> 0 THEN known + (ir - cr) * known / cr ELSE known END - delivery AS profit,
         CASE WHEN ir <> 0 THEN 100.0 * cr / ir ELSE 0 END AS coverage_pct
  FROM f, c
)
SELECT revenue, profit, CASE WHEN revenue > 0 THEN 100.0 * profit / revenue ELSE 0 END AS margin_pct, orders, coverage_pct,
       revenue_without_fee, coverage_pct < 90 AS low_coverage, revenue_without_fee > 0 AS missing_fee, false AS zero_tax
FROM x
