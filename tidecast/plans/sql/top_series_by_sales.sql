-- the ten series with the highest total sales
WITH cur AS (
  SELECT store, item, date, sales, recorded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item, date
                                 ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS n_versions
    FROM demand_history) WHERE rn = 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sales_sum DESC NULLS LAST, store, item)::INTEGER AS rank,
         store, item, sales_sum
  FROM (SELECT store, item, sum(sales)::BIGINT AS sales_sum FROM cur GROUP BY store, item))
WHERE rank <= 10
