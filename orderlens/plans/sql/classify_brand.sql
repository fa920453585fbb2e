-- Brand of the longest rule pattern matched by any item name, else the store's brand.
WITH m AS (
  SELECT i.store_id, i.order_id, r.brand, r.pattern,
         row_number() OVER (PARTITION BY i.store_id, i.order_id ORDER BY length(r.pattern) DESC, r.brand, r.pattern) AS k
  FROM order_lines i JOIN brand_rules r ON i.name ILIKE r.pattern
)
SELECT o.store_id, o.order_id, coalesce(m.brand, s.brand) AS brand
FROM order_book o LEFT JOIN m ON m.store_id = o.store_id AND m.order_id = o.order_id AND m.k = 1
LEFT JOIN stores s ON s.store_id = o.store_id
