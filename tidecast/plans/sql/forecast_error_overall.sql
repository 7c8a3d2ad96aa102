-- the same pairs pooled over all series
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1),
a AS (SELECT store, item, date, sales::DOUBLE AS v FROM cur WHERE sales IS NOT NULL AND sales >= 0),
p AS (SELECT x.store, x.item, x.date, x.v AS a, y.v AS f FROM a x JOIN a y
      ON x.store = y.store AND x.item = y.item AND y.date = x.date - 364
      WHERE x.date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31')
SELECT count(*)::BIGINT AS n_pairs, count(DISTINCT (store, item))::BIGINT AS n_series,
       avg(abs(f - a)) AS mae, avg((f - a) * (f - a)) AS mse,
       200.0 * avg(CASE WHEN abs(f) + abs(a) = 0 THEN 0.0 ELSE abs(f - a) / (abs(f) + abs(a)) END) AS smape
FROM p
