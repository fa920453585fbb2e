-- One-row summary over the rolling 90 days, with all-time customer figures.
WITH r AS (
  SELECT o.*, f.commission_pct FROM order_book o LEFT JOIN channel_fees f ON f.channel = o.channel
  WHERE o.status <> 'canceled' AND o.created_at >= TIMESTAMPTZ '2024-05-29 23:00:00+00' AND o.created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), head AS (
  SELECT coalesce(round(avg(total), 2), 0)::DECIMAL(12,2) AS ticket,
         coalesce(round(count(*) / nullif(count(DISTINCT (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE), 0), 1), 0) AS orders_per_day
  FROM r
), roll AS (
  SELECT count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0) AS spend
  FROM order_book WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY store_id, customer_id HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
), kpi AS (
  SELECT count(*) AS customers,
         CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE orders >= 2) / count(*), 1) ELSE 0 END AS repeat_pct,
         coalesce(round(avg(spend), 2), 0)::DECIMAL(12,2) AS mean_spend
  FROM roll
), lines AS (
  SELECT i.*, coalesce(a.canonical, lower(trim(i.name))) AS product_key
  FROM order_lines i JOIN r USING (store_id, order_id) LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
), perf AS (
  SELECT product_key, max(name) AS name, sum(quantity) AS quantity FROM lines GROUP BY 1 HAVING sum(quantity) > 0
  ORDER BY quantity DESC, product_key ASC NULLS LAST LIMIT 1
), cogs AS (
  SELECT coalesce(sum(l.quantity * c.cost), 0)::DOUBLE AS known,
         coalesce(sum(l.total) FILTER (WHERE c.cost IS NOT NULL), 0)::DOUBLE AS cr, coalesce(sum(l.total), 0)::DOUBLE AS ir
  FROM lines l LEFT JOIN product_costs c ON c.product = l.product_key
), reg AS (
  SELECT nullif(trim(region), '') AS region FROM r WHERE order_type = 'delivery'
), topreg AS (
  SELECT region, round_even(100.0 * count(*) / (SELECT count(*) FROM reg), 1) AS pct FROM reg WHERE region IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, region LIMIT 1
), money AS (
  SELECT coalesce(sum(total), 0)::DOUBLE AS revenue,
         coalesce(sum(total * coalesce(commission_pct, 0) * 0.01), 0)::DOUBLE AS commissions,
         (count(*) FILTER (WHERE order_type = 'delivery') * 7.0)::DOUBLE AS delivery
  FROM r
), pnl AS (
  SELECT revenue, revenue - commissions - revenue * 6 / 100 - CASE WHEN cr <> 0 THEN known + (ir - cr) * known / cr ELSE known END - delivery AS profit
  FROM money, cogs
)
SELECT head.ticket, head.orders_per_day, kpi.customers, kpi.repeat_pct, kpi.mean_spend,
       (SELECT name FROM perf) AS top_product, coalesce((SELECT quantity FROM perf), 0)::BIGINT AS top_product_qty,
       round(CASE WHEN ir <> 0 THEN 100.0 * cr / ir ELSE 0 END) AS cogs_coverage_pct,
       (SELECT region FROM topreg) AS top_region, (SELECT pct FROM topreg) AS top_region_pct,
       CASE WHEN pnl.revenue > 0 THEN 100.0 * pnl.profit / pnl.revenue ELSE 0 END AS margin_pct
FROM head, kpi, cogs, pnl
