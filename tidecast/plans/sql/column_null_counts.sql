-- missing values per column of every input table; NaN counts as missing
SELECT 'demand_history' AS table_name, 'date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'store' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE store IS NULL)::BIGINT AS n_null FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'item' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE item IS NULL)::BIGINT AS n_null FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'sales' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE sales IS NULL)::BIGINT AS n_null FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'recorded_at' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE recorded_at IS NULL)::BIGINT AS n_null FROM demand_history
UNION ALL
SELECT 'demand_future' AS table_name, 'id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_null FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'store' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE store IS NULL)::BIGINT AS n_null FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'item' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE item IS NULL)::BIGINT AS n_null FROM demand_future
UNION ALL
SELECT 'merchant_payments' AS table_name, '_c0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE _c0 IS NULL)::BIGINT AS n_null FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'transaction_date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS n_null FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'merchant_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE merchant_id IS NULL)::BIGINT AS n_null FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Transaction' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Total_Transaction IS NULL)::BIGINT AS n_null FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Paid' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Total_Paid IS NULL OR isnan(Total_Paid))::BIGINT AS n_null FROM merchant_payments
UNION ALL
SELECT 'passenger_months' AS table_name, 'series_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE series_id IS NULL)::BIGINT AS n_null FROM passenger_months
UNION ALL
SELECT 'passenger_months' AS table_name, 'month' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE month IS NULL)::BIGINT AS n_null FROM passenger_months
UNION ALL
SELECT 'passenger_months' AS table_name, 'total_passengers' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE total_passengers IS NULL)::BIGINT AS n_null FROM passenger_months
UNION ALL
SELECT 'co2_readings' AS table_name, 'station' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE station IS NULL)::BIGINT AS n_null FROM co2_readings
UNION ALL
SELECT 'co2_readings' AS table_name, 'ts' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS n_null FROM co2_readings
UNION ALL
SELECT 'co2_readings' AS table_name, 'co2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE co2 IS NULL OR isnan(co2))::BIGINT AS n_null FROM co2_readings
UNION ALL
SELECT 'calendar_events' AS table_name, 'event' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE event IS NULL)::BIGINT AS n_null FROM calendar_events
UNION ALL
SELECT 'calendar_events' AS table_name, 'date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_null FROM calendar_events
