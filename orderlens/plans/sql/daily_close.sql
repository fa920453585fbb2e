-- Today's figures against the median of the previous eight Tuesdays, with the top items.
WITH t AS (
  SELECT * FROM order_book
  WHERE created_at >= TIMESTAMPTZ '2024-08-27 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (
  SELECT (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS d, count(*) AS n FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
    AND (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16',
        DATE '2024-07-23', DATE '2024-07-30', DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20')
  GROUP BY 1
), q AS (
  SELECT i.name, sum(i.quantity) AS q FROM order_lines i JOIN t USING (store_id, order_id)
  WHERE t.status <> 'canceled' AND i.name IS NOT NULL GROUP BY 1
), a AS (
  SELECT count(*) FILTER (WHERE status <> 'canceled') AS orders,
         round(coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0), 2)::DECIMAL(12,2) AS revenue,
         coalesce(round(avg(total) FILTER (WHERE status <> 'canceled'), 2), 0)::DECIMAL(12,2) AS ticket,
         count(*) FILTER (WHERE status = 'canceled') AS canceled
  FROM t
), typ AS (SELECT coalesce(quantile_cont(n, 0.5), 0) AS typical FROM h)
SELECT orders, revenue, ticket, canceled, typical,
       CASE WHEN typical <> 0 THEN 100.0 * (orders - typical) / typical END AS vs_typical_pct,
       coalesce((SELECT list(name || ' (' || q || ')' ORDER BY q DESC NULLS LAST, name)
                 FROM (SELECT * FROM q ORDER BY q DESC NULLS LAST, name LIMIT 3)), []) AS top_items,
       true AS send
FROM a, typ
