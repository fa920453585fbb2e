-- The 25 most frequent address prefixes of delivery orders without a region.
WITH g AS (
  SELECT left(address_text, 70) AS prefix, count(*) AS orders FROM order_book
  WHERE order_type = 'delivery' AND region IS NULL AND address_text IS NOT NULL GROUP BY 1
)
SELECT prefix, orders, (row_number() OVER (ORDER BY orders DESC, prefix))::INT AS rank FROM g
ORDER BY orders DESC, prefix LIMIT 25
