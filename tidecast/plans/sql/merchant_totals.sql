-- grand totals over clean merchant rows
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
SELECT sum(Total_Transaction)::BIGINT AS total_transactions, sum(Total_Paid)::DOUBLE AS total_paid,
       count(DISTINCT merchant_id)::BIGINT AS n_merchants, count(*)::BIGINT AS n_rows
FROM clean
