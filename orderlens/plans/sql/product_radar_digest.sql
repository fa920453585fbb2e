-- The first six stalled and first six declining products.
WITH o AS (
  SELECT store_id, order_id, created_at FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-02 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, max(i.name) AS name, sum(i.quantity) AS units,
         max(o.created_at) AS last_at
  FROM order_lines i JOIN o USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1
),
stalled AS (
SELECT product_key, name, units AS units_56d,
       floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(last_at)) / 86400000000)::INT AS days_idle
FROM g WHERE units >= 8 AND floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(last_at)) / 86400000000) >= 10
), o2 AS (
  SELECT store_id, order_id, created_at FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-02 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g2 AS (
  SELECT coalesce(a.canonical, lower(trim(i.name))) AS product_key, max(i.name) AS name, sum(i.quantity) AS units,
         max(o2.created_at) AS last_at,
         coalesce(sum(i.quantity) FILTER (WHERE o2.created_at >= TIMESTAMPTZ '2024-08-13 23:00:00+00'), 0) AS recent,
         coalesce(sum(i.quantity) FILTER (WHERE o2.created_at >= TIMESTAMPTZ '2024-07-30 23:00:00+00'
                                          AND o2.created_at < TIMESTAMPTZ '2024-08-13 23:00:00+00'), 0) AS prior
  FROM order_lines i JOIN o2 USING (store_id, order_id)
  LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
  GROUP BY 1
),
declining AS (
SELECT product_key, name, recent, prior, round_even(100.0 * (1 - recent / prior), 0)::INT AS drop_pct
FROM g2
WHERE units >= 8 AND floor((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(last_at)) / 86400000000) < 10
  AND prior >= 5 AND recent < 0.6 * prior
), s6 AS (SELECT list(name ORDER BY units_56d DESC, product_key) AS names FROM (SELECT * FROM stalled ORDER BY units_56d DESC, product_key LIMIT 6)),
d6 AS (SELECT list(name ORDER BY drop_pct DESC, product_key) AS names FROM (SELECT * FROM declining ORDER BY drop_pct DESC, product_key LIMIT 6))
SELECT coalesce(s6.names, []) AS stalled, coalesce(d6.names, []) AS declining,
       len(coalesce(s6.names, [])) > 0 OR len(coalesce(d6.names, [])) > 0 AS send
FROM s6, d6
