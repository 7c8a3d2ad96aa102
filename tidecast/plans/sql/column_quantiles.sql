-- interpolated quantiles of every numeric input column
SELECT 'demand_history' AS table_name, 'store' AS column_name, count(store)::BIGINT AS n, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'item' AS column_name, count(item)::BIGINT AS n, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_history
UNION ALL
SELECT 'demand_history' AS table_name, 'sales' AS column_name, count(sales)::BIGINT AS n, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(sales::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_history
UNION ALL
SELECT 'demand_future' AS table_name, 'id' AS column_name, count(id)::BIGINT AS n, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'store' AS column_name, count(store)::BIGINT AS n, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(store::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_future
UNION ALL
SELECT 'demand_future' AS table_name, 'item' AS column_name, count(item)::BIGINT AS n, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(item::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM demand_future
UNION ALL
SELECT 'merchant_payments' AS table_name, '_c0' AS column_name, count(_c0)::BIGINT AS n, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(_c0::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'merchant_id' AS column_name, count(merchant_id)::BIGINT AS n, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(merchant_id::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Transaction' AS column_name, count(Total_Transaction)::BIGINT AS n, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(Total_Transaction::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM merchant_payments
UNION ALL
SELECT 'merchant_payments' AS table_name, 'Total_Paid' AS column_name, count(Total_Paid)::BIGINT AS n, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(Total_Paid::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM merchant_payments
UNION ALL
SELECT 'passenger_months' AS table_name, 'total_passengers' AS column_name, count(total_passengers)::BIGINT AS n, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(total_passengers::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM passenger_months
UNION ALL
SELECT 'co2_readings' AS table_name, 'co2' AS column_name, count(co2)::BIGINT AS n, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[1] AS q000, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[2] AS q005, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[3] AS q050, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[4] AS q095, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[5] AS q099, (quantile_cont(co2::DOUBLE, [0, 0.05, 0.5, 0.95, 0.99, 1]))[6] AS q100 FROM co2_readings
