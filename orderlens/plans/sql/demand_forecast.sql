-- Seven-day forecast from weekday medians of the last 56 whole days times the whole-day trend factor.
WITH v AS (
  SELECT (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS d, total FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), t AS (
  SELECT count(*) FILTER (WHERE d BETWEEN DATE '2024-07-30' AND DATE '2024-08-26') AS recent,
         count(*) FILTER (WHERE d BETWEEN DATE '2024-07-02' AND DATE '2024-07-29') AS prior FROM v
), fac AS (SELECT CASE WHEN prior >= 20 THEN least(1.5, greatest(0.6, recent / prior)) ELSE 1.0 END AS f FROM t),
daily AS (SELECT d, count(*) AS n, coalesce(sum(total), 0)::DOUBLE AS r FROM v WHERE d BETWEEN DATE '2024-07-02' AND DATE '2024-08-26' GROUP BY d),
w AS (
  SELECT dayofweek(d) AS dow, count(*) AS samples, quantile_cont(n, 0.5) AS nm, quantile_cont(r, 0.5) AS rm,
         list_sort(list(n)) AS ns, list_sort(list(r)) AS rs
  FROM daily GROUP BY 1
), days AS (SELECT (DATE '2024-08-28' + INTERVAL (k) DAY)::DATE AS day FROM range(7) AS x(k))
SELECT day, dayofweek(day)::INT AS dow,
       round_even(nm * f, 0)::BIGINT AS orders,
       round_even(ns[floor(0.25 * samples)::INT + 1] * f, 0)::BIGINT AS orders_min,
       round_even(ns[least(floor(0.75 * samples)::INT, samples - 1) + 1] * f, 0)::BIGINT AS orders_max,
       round_even(rm * f, 2) AS revenue,
       round_even(rs[floor(0.25 * samples)::INT + 1] * f, 2) AS revenue_min,
       round_even(rs[least(floor(0.75 * samples)::INT, samples - 1) + 1] * f, 2) AS revenue_max,
       samples::INT AS samples
FROM days JOIN w ON w.dow = dayofweek(days.day), fac
