-- indicator columns of store, item, weekday and month with row counts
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
    ON c.store = f.store AND c.item = f.item AND c.date = f.date),
s AS (
  SELECT 'store' AS source_column, store::VARCHAR AS level FROM panel
  UNION ALL SELECT 'item', item::VARCHAR FROM panel
  UNION ALL SELECT 'day_of_week', (isodow(date) - 1)::VARCHAR FROM panel
  UNION ALL SELECT 'month', month(date)::VARCHAR FROM panel)
SELECT source_column, level, source_column || '_' || level AS column_name, count(*)::BIGINT AS n_rows
FROM s WHERE level IS NOT NULL GROUP BY source_column, level
