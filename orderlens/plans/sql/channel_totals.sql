-- Totals of the rounded channel rows of the calendar 30 days.
WITH g AS (
  SELECT coalesce(channel, 'não informado') AS channel, sum(total) AS s
  FROM order_book
  WHERE status <> 'canceled'
    AND created_at >= TIMESTAMPTZ '2024-07-29 03:00:00+00' AND created_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
  GROUP BY 1
), r AS (
  SELECT g.channel, f.commission_pct, round(g.s, 2) AS gross,
         round(g.s * coalesce(f.commission_pct, 0) * 0.01, 2) AS commission,
         round(g.s - g.s * coalesce(f.commission_pct, 0) * 0.01, 2) AS net
  FROM g LEFT JOIN channel_fees f ON f.channel = g.channel
)
SELECT coalesce(sum(gross), 0)::DECIMAL(12,2) AS gross, coalesce(sum(commission), 0)::DECIMAL(12,2) AS commission,
       coalesce(sum(net), 0)::DECIMAL(12,2) AS net,
       100.0 * coalesce(sum(commission), 0)::DOUBLE / greatest(coalesce(sum(gross), 0)::DOUBLE, 1.0) AS commission_share_pct,
       count(*) FILTER (WHERE commission_pct IS NULL AND channel <> 'não informado') AS channels_without_fee
FROM r
