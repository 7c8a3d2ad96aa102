-- arrival delay per store and month
WITH r AS (
  SELECT store, date_trunc('month', date)::DATE AS month,
         (epoch_us(recorded_at) - (date_diff('day', DATE '1970-01-01', date) + 1)::BIGINT * 86400000000)::DOUBLE
           / 86400000000.0 AS d
  FROM demand_history)
SELECT store, month, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE d > 2)::BIGINT AS n_late,
       max(d) AS max_delay_days, quantile_cont(d, 0.99) AS p99_delay_days
FROM r GROUP BY store, month
