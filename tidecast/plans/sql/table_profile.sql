-- shape and per-column profile of every input table
SELECT table_name, column_name, ordinal::INTEGER AS ordinal, data_type, n_rows, n_columns::INTEGER AS n_columns, n_null, n_distinct FROM (
SELECT 'demand_history' AS table_name, 'date' AS column_name, 1 AS ordinal, 'date' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null, count(DISTINCT date)::BIGINT AS n_distinct FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'store' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE store IS NULL)::BIGINT AS n_null, count(DISTINCT store)::BIGINT AS n_distinct FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'item' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE item IS NULL)::BIGINT AS n_null, count(DISTINCT item)::BIGINT AS n_distinct FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'sales' AS column_name, 4 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE sales IS NULL)::BIGINT AS n_null, count(DISTINCT sales)::BIGINT AS n_distinct FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'recorded_at' AS column_name, 5 AS ordinal, 'timestamp' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE recorded_at IS NULL)::BIGINT AS n_null, count(DISTINCT recorded_at)::BIGINT AS n_distinct FROM demand_history
UNION ALL
SELECT 'demand_future' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 4 AS n_columns, count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_null, count(DISTINCT id)::BIGINT AS n_distinct FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'date' AS column_name, 2 AS ordinal, 'date' AS data_type, count(*)::BIGINT AS n_rows, 4 AS n_columns, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null, count(DISTINCT date)::BIGINT AS n_distinct FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'store' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 4 AS n_columns, count(*) FILTER (WHERE store IS NULL)::BIGINT AS n_null, count(DISTINCT store)::BIGINT AS n_distinct FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'item' AS column_name, 4 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 4 AS n_columns, count(*) FILTER (WHERE item IS NULL)::BIGINT AS n_null, count(DISTINCT item)::BIGINT AS n_distinct FROM demand_future
UNION ALL
SELECT 'merchant_payments' AS table_name, '_c0' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE _c0 IS NULL)::BIGINT AS n_null, count(DISTINCT _c0)::BIGINT AS n_distinct FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'transaction_date' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS n_null, count(DISTINCT transaction_date)::BIGINT AS n_distinct FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'merchant_id' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE merchant_id IS NULL)::BIGINT AS n_null, count(DISTINCT merchant_id)::BIGINT AS n_distinct FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Transaction' AS column_name, 4 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE Total_Transaction IS NULL)::BIGINT AS n_null, count(DISTINCT Total_Transaction)::BIGINT AS n_distinct FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Paid' AS column_name, 5 AS ordinal, 'double' AS data_type, count(*)::BIGINT AS n_rows, 5 AS n_columns, count(*) FILTER (WHERE Total_Paid IS NULL)::BIGINT AS n_null, count(DISTINCT Total_Paid)::BIGINT AS n_distinct FROM merchant_payments
UNION ALL
SELECT 'passenger_months' AS table_name, 'series_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE series_id IS NULL)::BIGINT AS n_null, count(DISTINCT series_id)::BIGINT AS n_distinct FROM passenger_months
UNION ALL
SELECT 'passenger_months' AS table_name, 'month' AS column_name, 2 AS ordinal, 'date' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE month IS NULL)::BIGINT AS n_null, count(DISTINCT month)::BIGINT AS n_distinct FROM passenger_months
UNION ALL
SELECT 'passenger_months' AS table_name, 'total_passengers' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE total_passengers IS NULL)::BIGINT AS n_null, count(DISTINCT total_passengers)::BIGINT AS n_distinct FROM passenger_months
UNION ALL
SELECT 'co2_readings' AS table_name, 'station' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE station IS NULL)::BIGINT AS n_null, count(DISTINCT station)::BIGINT AS n_distinct FROM co2_readings
UNION ALL
SELECT 'co2_readings' AS table_name, 'ts' AS column_name, 2 AS ordinal, 'timestamp' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS n_null, count(DISTINCT ts)::BIGINT AS n_distinct FROM co2_readings
UNION ALL
SELECT 'co2_readings' AS table_name, 'co2' AS column_name, 3 AS ordinal, 'double' AS data_type, count(*)::BIGINT AS n_rows, 3 AS n_columns, count(*) FILTER (WHERE co2 IS NULL)::BIGINT AS n_null, count(DISTINCT co2)::BIGINT AS n_distinct FROM co2_readings
UNION ALL
SELECT 'calendar_events' AS table_name, 'event' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*)::BIGINT AS n_rows, 2 AS n_columns, count(*) FILTER (WHERE event IS NULL)::BIGINT AS n_null, count(DISTINCT event)::BIGINT AS n_distinct FROM calendar_events
UNION ALL
SELECT 'calendar_events' AS table_name, 'date' AS column_name, 2 AS ordinal, 'date' AS data_type, count(*)::BIGINT AS n_rows, 2 AS n_columns, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null, count(DISTINCT date)::BIGINT AS n_distinct FROM calendar_events)
