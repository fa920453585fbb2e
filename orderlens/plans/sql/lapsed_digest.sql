-- Lapsed repeat customers: count, spend and the names of the top five by spend.
WITH r AS (
  SELECT store_id, customer_id, count(*) FILTER (WHERE status <> 'canceled') AS orders,
         coalesce(sum(total) FILTER (WHERE status <> 'canceled'), 0) AS spend,
         max(created_at) FILTER (WHERE status <> 'canceled') AS last_at
  FROM order_book
  WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status <> 'canceled') > 0
), l AS (SELECT * FROM r WHERE orders >= 2 AND last_at < TIMESTAMPTZ '2024-07-28 23:00:00+00'),
top AS (SELECT * FROM l ORDER BY spend DESC, store_id, customer_id LIMIT 5)
SELECT (SELECT count(*) FROM l) AS customers, (SELECT round(coalesce(sum(spend), 0), 2) FROM l)::DECIMAL(12,2) AS spend,
       coalesce((SELECT list(d.name ORDER BY t.spend DESC, t.store_id, t.customer_id)
                 FROM top t JOIN diners d USING (store_id, customer_id) WHERE d.name IS NOT NULL), []) AS top_names,
       (SELECT count(*) FROM l) > 0 AS send
