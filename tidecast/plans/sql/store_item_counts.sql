-- per store: distinct items, current rows, first and last day
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT store, count(DISTINCT item)::BIGINT AS n_items, count(*)::BIGINT AS n_rows,
       min(date) AS first_date, max(date) AS last_date
FROM cur WHERE store IS NOT NULL GROUP BY store
