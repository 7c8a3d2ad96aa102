-- indicator columns of merchant, weekday and month; the lowest level of each is dropped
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
s AS (
  SELECT 'merchant_id' AS source_column, merchant_id AS lv FROM clean
  UNION ALL SELECT 'day_of_week', isodow(transaction_date) - 1 FROM clean
  UNION ALL SELECT 'month', month(transaction_date) FROM clean),
c AS (SELECT source_column, lv, count(*)::BIGINT AS n_rows FROM s WHERE lv IS NOT NULL GROUP BY source_column, lv)
SELECT source_column, lv::VARCHAR AS level, source_column || '_' || lv::VARCHAR AS column_name, n_rows,
       (lv = min(lv) OVER (PARTITION BY source_column)) AS dropped
FROM c
