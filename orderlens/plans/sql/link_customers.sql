-- Customer records of all stores with the person that their phone number stands for.
WITH d AS (
  SELECT store_id, customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM diners
), n AS (
  SELECT store_id, customer_id, CASE WHEN length(digits) IN (12, 13) AND digits LIKE '55%' THEN substr(digits, 3) ELSE digits END AS number FROM d
), r AS (
  SELECT store_id, customer_id, store_id || '/' || customer_id AS own,
         CASE WHEN length(number) IN (10, 11) THEN number ELSE 'record ' || store_id || '/' || customer_id END AS number FROM n
), o AS (
  SELECT store_id, customer_id, count(*) AS orders, coalesce(sum(total), 0) AS spend FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00' GROUP BY 1, 2
), p AS (
  SELECT r.number, first(r.own ORDER BY r.store_id, r.customer_id) AS person, count(*) AS records, count(DISTINCT s.brand) AS brands,
         coalesce(sum(o.orders), 0) AS orders, coalesce(sum(o.spend), 0) AS spend
  FROM r LEFT JOIN stores s ON s.store_id = r.store_id
  LEFT JOIN o ON o.store_id = r.store_id AND o.customer_id = r.customer_id GROUP BY 1
)
SELECT r.store_id, r.customer_id, p.person, p.records, p.brands, p.orders::BIGINT AS orders, p.spend::DECIMAL(14, 2) AS spend
FROM r JOIN p ON p.number = r.number
