-- calendar features of every panel row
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
SELECT store, item, date, sales, month(date)::INTEGER AS month, day(date)::INTEGER AS day_of_month,
       dayofyear(date)::INTEGER AS day_of_year, week(date)::INTEGER AS week_of_year,
       (isodow(date) - 1)::INTEGER AS day_of_week, year(date)::INTEGER AS year,
       (isodow(date) >= 5)::INTEGER AS is_wknd, (day(date) = 1)::INTEGER AS is_month_start,
       (date = last_day(date))::INTEGER AS is_month_end
FROM panel
