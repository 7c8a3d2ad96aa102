-- repeated and missing days per series of the raw history
WITH d AS (SELECT store, item, date, count(*) AS c FROM demand_history GROUP BY store, item, date),
s AS (SELECT store, item, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_dates,
             count(*) FILTER (WHERE c > 1)::BIGINT AS n_repeated_dates,
             min(date) AS first_date, max(date) AS last_date
      FROM d GROUP BY store, item)
SELECT store, item, n_rows, n_dates, n_repeated_dates, first_date, last_date,
       (last_date - first_date + 1 - n_dates)::BIGINT AS n_missing_days,
       (n_repeated_dates = 0 AND last_date - first_date + 1 - n_dates = 0) AS regular
FROM s
