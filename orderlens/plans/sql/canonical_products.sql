-- Product key of every order line.
SELECT i.store_id, i.order_id, i.line_path, coalesce(a.canonical, lower(trim(i.name))) AS product_key
FROM order_lines i LEFT JOIN product_aliases a ON a.alias = lower(trim(i.name))
