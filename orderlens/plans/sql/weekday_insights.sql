-- Strongest and weakest weekday, weekend ticket gap and the weekdays whose peak starts earliest.
WITH w AS (
  SELECT timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt, total FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (SELECT dayofweek(lt) AS dow, hour(lt) AS hour, count(*) AS n FROM w GROUP BY 1, 2),
p AS (SELECT dow, min(hour) FILTER (WHERE n >= 0.6 * top) AS peak_start FROM (SELECT *, max(n) OVER (PARTITION BY dow) AS top FROM h) GROUP BY dow),
d AS (SELECT dayofweek(lt) AS dow, round(count(*) / count(DISTINCT lt::DATE), 1) AS opd FROM w GROUP BY 1),
s AS (
  SELECT round(avg(total) FILTER (WHERE dayofweek(lt) IN (5, 6, 0)), 2) AS we, round(avg(total) FILTER (WHERE dayofweek(lt) NOT IN (5, 6, 0)), 2) AS mid FROM w
), x AS (
  SELECT (SELECT dow FROM d ORDER BY opd DESC, dow LIMIT 1)::INT AS strongest_dow, (SELECT dow FROM d ORDER BY opd, dow LIMIT 1)::INT AS weakest_dow,
         (SELECT round(100.0 * min(opd) / max(opd)) FROM d)::INT AS weak_to_strong_pct,
         (SELECT CASE WHEN we IS NOT NULL AND mid IS NOT NULL THEN 100.0 * (we - mid)::DOUBLE / mid::DOUBLE END FROM s) AS ticket_gap_pct,
         (SELECT list(dow::INT ORDER BY dow) FROM p WHERE peak_start = (SELECT min(peak_start) FROM p)) AS earliest_peak_dows
)
SELECT strongest_dow, weakest_dow, weak_to_strong_pct, ticket_gap_pct, coalesce(abs(ticket_gap_pct) >= 3, false) AS ticket_gap_notable,
       earliest_peak_dows
FROM x WHERE (SELECT count(*) FROM d) > 0
