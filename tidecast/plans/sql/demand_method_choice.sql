WITH cur AS (
  SELECT store, item, date, sales,
    row_number() OVER (PARTITION BY store, item, date ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS r
  FROM demand_history
), a AS (
  SELECT store, item, date, sales::DOUBLE AS v FROM cur WHERE r = 1 AND sales >= 0
), level AS (
  SELECT store, item, avg(v) AS v FROM a
  WHERE date BETWEEN DATE '2017-01-01' - 365 AND DATE '2016-12-31' GROUP BY ALL
), pairs AS (
  SELECT a.store, a.item, a.v AS act, y.v AS f_year, q.v AS f_quarter, level.v AS f_mean
  FROM a
  JOIN a y ON y.store = a.store AND y.item = a.item AND y.date = a.date - 364
  JOIN a q ON q.store = a.store AND q.item = a.item AND q.date = a.date - 91
  JOIN level ON level.store = a.store AND level.item = a.item
  WHERE a.date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
), long AS (
  SELECT store, item, act, 1 AS place, 'year' AS method, f_year AS f FROM pairs
  UNION ALL SELECT store, item, act, 2, 'quarter', f_quarter FROM pairs
  UNION ALL SELECT store, item, act, 3, 'mean', f_mean FROM pairs
), errors AS (
  SELECT store, item, place, method, count(*) AS n_days, avg(abs(f - act)) AS mae, avg((f - act) * (f - act)) AS mse,
    200 * avg(CASE WHEN abs(f) + abs(act) = 0 THEN 0 ELSE abs(f - act) / (abs(f) + abs(act)) END) AS smape
  FROM long GROUP BY ALL
), by_measure AS (
  UNPIVOT errors ON mae, mse, smape INTO NAME measure VALUE error
), tied AS (
  SELECT *, min(error) OVER (PARTITION BY store, item, measure) AS best FROM by_measure
)
SELECT store, item, measure, arg_min(method, place) AS method, arg_min(error, place) AS error, any_value(n_days) AS n_days
FROM tied WHERE error <= best * (1 + 1e-9) GROUP BY store, item, measure
