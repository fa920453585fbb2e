-- Channel economics over the calendar 30 local days ending 2024-08-27 20:00 local.
WITH g AS (
  SELECT coalesce(channel, 'não informado') AS channel, count(*) AS orders, sum(total) AS s
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00'
    AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1
)
SELECT g.channel, g.orders, round(g.s, 2)::DECIMAL(12,2) AS gross, f.commission_pct,
       round(g.s * coalesce(f.commission_pct, 0) * 0.01, 2)::DECIMAL(12,2) AS commission,
       round(g.s - g.s * coalesce(f.commission_pct, 0) * 0.01, 2)::DECIMAL(12,2) AS net
FROM g LEFT JOIN channel_fees f ON f.channel = g.channel
