-- Product costs not updated for more than 60 days.
SELECT count(*) FILTER (WHERE updated_at < TIMESTAMPTZ '2024-06-28 23:00:00+00') AS stale, count(*) AS total FROM product_costs
