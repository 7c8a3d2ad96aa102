-- sales statistics per series and calendar month
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT store, item, month(date)::INTEGER AS month, count(sales)::BIGINT AS n,
       sum(sales)::BIGINT AS sales_sum, avg(sales)::DOUBLE AS sales_mean,
       median(sales)::DOUBLE AS sales_median, stddev_samp(sales)::DOUBLE AS sales_std
FROM cur GROUP BY store, item, month(date)
