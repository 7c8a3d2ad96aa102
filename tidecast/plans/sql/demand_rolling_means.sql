-- trailing means over calendar days, with and without the current day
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
       (SELECT CASE WHEN count(q.sales) = 2 THEN sum(q.sales)::DOUBLE / 2 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 1 AND p.date) AS sales_roll_mean_2,
       (SELECT CASE WHEN count(q.sales) = 3 THEN sum(q.sales)::DOUBLE / 3 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 2 AND p.date) AS sales_roll_mean_3,
       (SELECT CASE WHEN count(q.sales) = 5 THEN sum(q.sales)::DOUBLE / 5 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 4 AND p.date) AS sales_roll_mean_5,
       (SELECT CASE WHEN count(q.sales) = 2 THEN sum(q.sales)::DOUBLE / 2 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 2 AND p.date - 1) AS sales_shift_roll_mean_2,
       (SELECT CASE WHEN count(q.sales) = 3 THEN sum(q.sales)::DOUBLE / 3 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 3 AND p.date - 1) AS sales_shift_roll_mean_3,
       (SELECT CASE WHEN count(q.sales) = 5 THEN sum(q.sales)::DOUBLE / 5 END FROM panel q WHERE q.store = p.store AND q.item = p.item AND q.date BETWEEN p.date - 5 AND p.date - 1) AS sales_shift_roll_mean_5
FROM panel p
