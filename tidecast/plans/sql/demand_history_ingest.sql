-- clean table: the valid current version of every key with its row count
SELECT store, item, date, sales, recorded_at::TIMESTAMP AS recorded_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY store, item, date
                               ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY store, item, date)::BIGINT AS n_versions
  FROM demand_history)
WHERE rn = 1 AND sales IS NOT NULL AND sales >= 0
