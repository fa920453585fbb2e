-- Region of the longest pattern matching each stored address.
WITH m AS (
  SELECT o.store_id, o.order_id, r.region, r.pattern
  FROM order_book o JOIN region_rules r ON o.address_text ILIKE r.pattern
)
SELECT o.store_id, o.order_id,
       (SELECT region FROM m WHERE m.store_id = o.store_id AND m.order_id = o.order_id
        ORDER BY length(pattern) DESC, pattern LIMIT 1) AS region
FROM order_book o WHERE o.address_text IS NOT NULL
