-- history and future rows labelled by split
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT store, item, date, sales, NULL::BIGINT AS id,
       CASE WHEN date < DATE '2017-01-01' THEN 'train'
            WHEN date <= DATE '2017-03-31' THEN 'validation' ELSE 'later' END AS split
FROM cur
UNION ALL
SELECT store, item, date, NULL::BIGINT AS sales, id, 'future' AS split FROM demand_future
