-- Median service minutes of the last hour's completions against the same slot of the previous Tuesdays.
WITH m AS (
  SELECT completed_at, timezone('UTC', completed_at) - INTERVAL 3 HOUR AS lt,
         (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
  FROM order_book
  WHERE status IN ('closed', 'delivered') AND completed_at > created_at AND completed_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
), ok AS (SELECT * FROM m WHERE minutes BETWEEN 1 AND 180),
now AS (SELECT minutes FROM ok WHERE completed_at >= TIMESTAMPTZ '2024-08-27 22:00:00+00'),
hist AS (
  SELECT minutes FROM ok
  WHERE lt::DATE IN (DATE '2024-07-02', DATE '2024-07-09', DATE '2024-07-16', DATE '2024-07-23', DATE '2024-07-30',
                     DATE '2024-08-06', DATE '2024-08-13', DATE '2024-08-20')
    AND hour(lt) * 60 + minute(lt) > 1140 AND hour(lt) * 60 + minute(lt) <= 1200
)
SELECT (SELECT quantile_cont(minutes, 0.5) FROM now) AS now_median, (SELECT count(*) FROM now) AS now_n,
       (SELECT quantile_cont(minutes, 0.5) FROM hist) AS typical, (SELECT count(*) FROM hist) AS hist_n
