-- earliest and latest date over history and future rows
SELECT min(date) AS min_date, max(date) AS max_date
FROM (SELECT date FROM demand_history UNION ALL SELECT date FROM demand_future)
