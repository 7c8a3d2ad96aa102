-- keys delivered more than once
SELECT store, item, date, count(*)::BIGINT AS n_rows,
       count(DISTINCT (coalesce(sales::VARCHAR, '<null>'), recorded_at))::BIGINT AS n_distinct_rows,
       count(DISTINCT sales)::BIGINT AS n_sales_values,
       (count(DISTINCT sales) > 1 OR (count(sales) > 0 AND count(sales) < count(*))) AS conflict,
       min(recorded_at)::TIMESTAMP AS first_recorded_at, max(recorded_at)::TIMESTAMP AS last_recorded_at
FROM demand_history GROUP BY store, item, date HAVING count(*) > 1
