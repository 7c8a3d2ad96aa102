-- distinct stores, items and series among current rows
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT count(DISTINCT store)::BIGINT AS n_stores, count(DISTINCT item)::BIGINT AS n_items,
       count(DISTINCT (store, item))::BIGINT AS n_series
FROM cur
