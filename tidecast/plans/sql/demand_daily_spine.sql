-- every day of every series between its first and last current date
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1),
b AS (SELECT store, item, min(date) AS lo, max(date) AS hi FROM cur GROUP BY store, item),
days AS (SELECT store, item, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT d.store, d.item, d.date, c.sales, (c.date IS NOT NULL) AS observed
FROM days d LEFT JOIN cur c ON c.store = d.store AND c.item = d.item AND c.date = d.date
