-- sales of the same series k calendar days earlier
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1),
panel AS (
  SELECT coalesce(c.store, f.store) AS store, coalesce(c.item, f.item) AS item,
         coalesce(c.date, f.date) AS date, c.sales AS sales
  FROM cur c FULL OUTER JOIN (SELECT DISTINCT store, item, date FROM demand_future) f
    ON c.store = f.store AND c.item = f.item AND c.date = f.date)
SELECT p.store, p.item, p.date, p.sales,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 91)::DOUBLE AS sales_lag_91,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 98)::DOUBLE AS sales_lag_98,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 105)::DOUBLE AS sales_lag_105,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 112)::DOUBLE AS sales_lag_112,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 119)::DOUBLE AS sales_lag_119,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 126)::DOUBLE AS sales_lag_126,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 182)::DOUBLE AS sales_lag_182,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 364)::DOUBLE AS sales_lag_364,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 546)::DOUBLE AS sales_lag_546,
       (SELECT q.sales FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date = p.date - 728)::DOUBLE AS sales_lag_728
FROM panel p
