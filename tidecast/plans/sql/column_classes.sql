-- column classes of the raw merchant export
WITH c AS (
  SELECT '_c0' AS column_name, count(DISTINCT _c0)::BIGINT AS n_distinct, false AS is_text FROM merchant_payments
  UNION ALL SELECT 'transaction_date', count(DISTINCT transaction_date), true FROM merchant_payments
  UNION ALL SELECT 'merchant_id', count(DISTINCT merchant_id), false FROM merchant_payments
  UNION ALL SELECT 'Total_Transaction', count(DISTINCT Total_Transaction), false FROM merchant_payments
  UNION ALL SELECT 'Total_Paid', count(DISTINCT Total_Paid), false FROM merchant_payments),
k AS (SELECT *, CASE WHEN is_text AND n_distinct > 20 THEN 'cat_but_car' WHEN is_text THEN 'cat'
                     WHEN n_distinct < 10 THEN 'cat' ELSE 'num' END AS col_class FROM c)
SELECT column_name, n_distinct, col_class, (col_class = 'cat' AND n_distinct BETWEEN 3 AND 10) AS encodable FROM k
