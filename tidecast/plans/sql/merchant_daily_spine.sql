-- every day of every merchant, zero-filled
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
  WHERE rn = 1),
b AS (SELECT merchant_id, min(transaction_date) AS lo, max(transaction_date) AS hi FROM clean GROUP BY merchant_id),
days AS (SELECT merchant_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS transaction_date FROM b)
SELECT d.merchant_id, d.transaction_date,
       CASE WHEN c.transaction_date IS NULL THEN 0 ELSE c.Total_Transaction END::BIGINT AS Total_Transaction,
       CASE WHEN c.transaction_date IS NULL THEN 0.0 ELSE c.Total_Paid END::DOUBLE AS Total_Paid,
       (c.transaction_date IS NOT NULL) AS observed
FROM days d LEFT JOIN clean c ON c.merchant_id = d.merchant_id AND c.transaction_date = d.transaction_date
