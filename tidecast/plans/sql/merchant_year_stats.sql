-- daily transaction count statistics per merchant and year
WITH parsed AS (
  SELECT _c0, merchant_id, Total_Transaction, Total_Paid,
         coalesce(try_strptime(trim(transaction_date), '%Y-%m-%d'),
                  try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(transaction_date), '%d.%m.%Y'))::DATE AS transaction_date
  FROM merchant_payments),
clean AS (
  SELECT merchant_id, transaction_date, Total_Transaction, Total_Paid FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, transaction_date ORDER BY _c0) AS rn
    FROM parsed
    WHERE transaction_date IS NOT NULL AND merchant_id IS NOT NULL
      AND Total_Transaction IS NOT NULL AND Total_Transaction >= 0)
  WHERE rn = 1)
SELECT merchant_id, year(transaction_date)::INTEGER AS year, count(*)::BIGINT AS n,
       sum(Total_Transaction)::BIGINT AS txn_sum, avg(Total_Transaction)::DOUBLE AS txn_mean,
       median(Total_Transaction)::DOUBLE AS txn_median, stddev_samp(Total_Transaction)::DOUBLE AS txn_std
FROM clean GROUP BY merchant_id, year(transaction_date)
