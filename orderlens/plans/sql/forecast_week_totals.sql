-- Next week's forecast for the group and for each brand and unit alone, summed over its rounded days.
WITH v AS (
  SELECT (timezone('UTC', created_at) - INTERVAL 3 HOUR)::DATE AS d, brand, unit, total FROM order_book
  WHERE status <> 'canceled' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), g AS (
  SELECT 'all' AS dimension, NULL::VARCHAR AS value, d, total FROM v
  UNION ALL SELECT 'brand', brand, d, total FROM v WHERE brand IS NOT NULL
  UNION ALL SELECT 'unit', unit, d, total FROM v WHERE unit IS NOT NULL
), t AS (
  SELECT dimension, value, count(*) FILTER (WHERE d BETWEEN DATE '2024-07-30' AND DATE '2024-08-26') AS recent,
         count(*) FILTER (WHERE d BETWEEN DATE '2024-07-02' AND DATE '2024-07-29') AS prior FROM g GROUP BY 1, 2
), fac AS (
  SELECT dimension, value, CASE WHEN prior >= 20 THEN least(1.5, greatest(0.6, recent / prior)) ELSE 1.0 END::DOUBLE AS f FROM t
), daily AS (
  SELECT dimension, value, d, count(*) AS n, coalesce(sum(total), 0)::DOUBLE AS r FROM g
  WHERE d BETWEEN DATE '2024-07-02' AND DATE '2024-08-26' GROUP BY 1, 2, 3
), w AS (
  SELECT dimension, value, dayofweek(d) AS dow, quantile_cont(n, 0.5) AS nm, quantile_cont(r, 0.5) AS rm FROM daily GROUP BY 1, 2, 3
)
SELECT w.dimension, w.value, count(*)::INT AS days, sum(round_even(nm * f, 0))::BIGINT AS orders, sum(round_even((rm * f)::DECIMAL(18, 6) * 100, 0) / 100) AS revenue,
       round(max(f), 3) AS factor
FROM w JOIN fac ON fac.dimension = w.dimension AND fac.value IS NOT DISTINCT FROM w.value GROUP BY 1, 2
