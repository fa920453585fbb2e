-- Each store's daily sales as known at the local midnight that ends the day, and as the whole log has them.
WITH e AS (
  SELECT f.event_id, f.received_at, f.store_id, s.platform IS NOT DISTINCT FROM 'pos' AS pos,
         CASE WHEN json_valid(payload) AND ltrim(payload, E' \t\n\r') LIKE '{%' THEN payload::JSON END AS j
  FROM feed_events f JOIN stores s ON s.store_id = f.store_id
  WHERE CASE WHEN s.platform IS NOT DISTINCT FROM 'pos' THEN kind = 'pos' ELSE kind IN ('polling', 'backfill') END
), v AS (
  SELECT event_id, received_at, store_id, CASE WHEN pos THEN j->>'id_sale' ELSE j->>'id' END AS order_id,
         CASE WHEN NOT pos THEN j->>'status' WHEN j->>'canceled' = 'S' THEN 'canceled' ELSE 'closed' END AS status,
         coalesce(TRY_CAST(CASE WHEN pos THEN j->>'total_amount' ELSE j->>'total' END AS DECIMAL(12,2)), 0) AS total,
         TRY_CAST(CASE WHEN regexp_matches(trim(j->>'created_at'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(j->>'created_at')
                       ELSE trim(j->>'created_at') || 'Z' END AS TIMESTAMPTZ) AS created_at
  FROM e WHERE j IS NOT NULL
), f AS (
  SELECT *, first_value(created_at) OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) AS made_at
  FROM v WHERE coalesce(order_id, '') <> ''
), d AS (
  SELECT *, (timezone('UTC', made_at) - INTERVAL 3 HOUR)::DATE AS day FROM f WHERE made_at IS NOT NULL
), o AS (
  SELECT store_id, order_id, day,
         arg_max({'status': status, 'total': total}, (received_at, event_id)) AS fin,
         arg_max({'status': status, 'total': total}, (received_at, event_id))
           FILTER (WHERE timezone('UTC', received_at) - INTERVAL 3 HOUR < day + INTERVAL 1 DAY) AS clo
  FROM d GROUP BY ALL
), b AS (
  SELECT *, coalesce(fin.status <> 'canceled', false) AS f_ok, coalesce(clo.status <> 'canceled', false) AS c_ok FROM o
)
SELECT store_id, day, count(*) FILTER (WHERE c_ok) AS orders_at_close,
       coalesce(sum(clo.total) FILTER (WHERE c_ok), 0)::DECIMAL(14,2) AS revenue_at_close,
       count(*) FILTER (WHERE f_ok) AS orders_final,
       coalesce(sum(fin.total) FILTER (WHERE f_ok), 0)::DECIMAL(14,2) AS revenue_final,
       count(*) FILTER (WHERE f_ok AND NOT c_ok) AS added, count(*) FILTER (WHERE c_ok AND NOT f_ok) AS removed
FROM b GROUP BY store_id, day
