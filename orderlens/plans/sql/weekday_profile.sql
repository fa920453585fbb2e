-- Per local weekday over the rolling 60 days: orders per active date, ticket and peak hours.
WITH w AS (
  SELECT timezone('UTC', created_at) - INTERVAL 3 HOUR AS lt, total FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-06-28 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), h AS (
  SELECT dayofweek(lt) AS dow, hour(lt) AS hour, count(*) AS n FROM w GROUP BY 1, 2
), p AS (
  SELECT dow, min(hour) FILTER (WHERE n = top) AS peak_hour, min(hour) FILTER (WHERE n >= 0.6 * top) AS peak_start
  FROM (SELECT *, max(n) OVER (PARTITION BY dow) AS top FROM h) GROUP BY dow
), d AS (
  SELECT dayofweek(lt) AS dow, round(count(*) / count(DISTINCT lt::DATE), 1) AS orders_per_day,
         round(avg(total), 2)::DECIMAL(12,2) AS ticket
  FROM w GROUP BY 1
)
SELECT d.dow::INT AS dow, orders_per_day, ticket, peak_hour::INT AS peak_hour, peak_start::INT AS peak_start FROM d JOIN p USING (dow)
