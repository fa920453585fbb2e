-- Invoiced purchases against the cost of the goods sold, per month and so far.
WITH i AS (
  SELECT l.store_id, l.order_id, sum(l.quantity * c.cost)::DOUBLE AS known,
         (sum(l.total) FILTER (WHERE c.cost IS NOT NULL))::DOUBLE AS costed,
         (sum(l.total) FILTER (WHERE c.cost IS NULL))::DOUBLE AS uncosted
  FROM order_lines l LEFT JOIN product_costs c ON c.product = lower(trim(l.name)) GROUP BY 1, 2
), o AS (
  SELECT date_trunc('month', (b.created_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR)::DATE AS month,
         coalesce(b.total, 0)::DOUBLE AS revenue, i.known, i.costed, i.uncosted
  FROM order_book b LEFT JOIN i ON i.store_id = b.store_id AND i.order_id = b.order_id
  WHERE b.status <> 'canceled' AND b.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), s AS (
  SELECT month, sum(revenue) AS revenue,
         coalesce(sum(known), 0) + coalesce(sum(uncosted), 0) * coalesce(sum(known) / nullif(sum(costed), 0), 0) AS cogs FROM o GROUP BY 1
), p AS (
  SELECT date_trunc('month', issued_on)::DATE AS month, sum(amount)::DOUBLE AS purchases FROM invoices
  WHERE issued_on <= DATE '2024-08-27' GROUP BY 1
), m AS (
  SELECT coalesce(s.month, p.month) AS month, coalesce(revenue, 0) AS revenue, coalesce(cogs, 0) AS cogs, coalesce(purchases, 0) AS purchases
  FROM s FULL JOIN p ON p.month = s.month
)
SELECT *, purchases - cogs AS gap, sum(purchases - cogs) OVER (ORDER BY month) AS gap_to_date, 100 * purchases / nullif(revenue, 0) AS purchases_pct FROM m
