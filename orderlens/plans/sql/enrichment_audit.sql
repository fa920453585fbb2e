-- Orders per brand (with revenue) and unit, deliveries per neighborhood (top 12) and region (top 20).
WITH b AS (SELECT 'brand' AS dimension, brand AS value, count(*) AS orders, coalesce(sum(total), 0)::DECIMAL(12,2) AS revenue
           FROM order_book GROUP BY brand),
u AS (SELECT 'unit' AS dimension, unit AS value, count(*) AS orders, NULL::DECIMAL(12,2) AS revenue FROM order_book GROUP BY unit),
n AS (SELECT 'neighborhood' AS dimension, neighborhood AS value, count(*) AS orders, NULL::DECIMAL(12,2) AS revenue
      FROM order_book WHERE order_type = 'delivery' GROUP BY neighborhood ORDER BY orders DESC, value ASC NULLS LAST LIMIT 12),
r AS (SELECT 'region' AS dimension, region AS value, count(*) AS orders, NULL::DECIMAL(12,2) AS revenue
      FROM order_book WHERE order_type = 'delivery' GROUP BY region ORDER BY orders DESC, value ASC NULLS LAST LIMIT 20)
SELECT * FROM b UNION ALL SELECT * FROM u UNION ALL SELECT * FROM n UNION ALL SELECT * FROM r
