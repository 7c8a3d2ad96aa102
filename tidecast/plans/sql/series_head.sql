-- first five current rows of every series
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT store, item, row_num, date, sales FROM (
  SELECT store, item, date, sales,
         row_number() OVER (PARTITION BY store, item ORDER BY date)::INTEGER AS row_num
  FROM cur)
WHERE row_num <= 5
