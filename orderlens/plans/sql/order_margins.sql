-- Earnings of every valid order; uncosted lines at the month's cost ratio.
WITH i AS (
  SELECT l.store_id, l.order_id, sum(l.quantity * c.cost)::DOUBLE AS known,
         (sum(l.total) FILTER (WHERE c.cost IS NOT NULL))::DOUBLE AS costed,
         (sum(l.total) FILTER (WHERE c.cost IS NULL))::DOUBLE AS uncosted
  FROM order_lines l LEFT JOIN product_costs c ON c.product = lower(trim(l.name)) GROUP BY 1, 2
), o AS (
  SELECT b.store_id, b.order_id, date_trunc('month', (b.created_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR)::DATE AS month,
         coalesce(b.total, 0)::DOUBLE AS revenue, coalesce(f.commission_pct, 0)::DOUBLE AS pct,
         CASE WHEN b.order_type = 'delivery' THEN 7.0 ELSE 0.0 END::DOUBLE AS delivery, i.known, i.costed, i.uncosted
  FROM order_book b LEFT JOIN i ON i.store_id = b.store_id AND i.order_id = b.order_id
  LEFT JOIN channel_fees f ON f.channel = b.channel
  WHERE b.status <> 'canceled' AND b.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), r AS (SELECT month, coalesce(sum(known) / nullif(sum(costed), 0), 0) AS ratio FROM o GROUP BY 1),
m AS (
  SELECT store_id, order_id, o.month, revenue, revenue * pct / 100 AS commission, revenue * 0.06::DOUBLE AS tax,
         coalesce(known, 0) + coalesce(uncosted, 0) * ratio AS cogs, delivery
  FROM o JOIN r ON r.month = o.month
)
SELECT *, revenue - commission - tax - cogs - delivery AS profit FROM m
