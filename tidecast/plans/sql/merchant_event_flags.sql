-- Black Friday and summer solstice flags of every clean merchant row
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
ev AS (SELECT date,
              max((lower(trim(event)) = 'black_friday')::INTEGER) AS bf,
              max((lower(trim(event)) = 'summer_solstice')::INTEGER) AS ss
       FROM calendar_events GROUP BY date)
SELECT c.merchant_id, c.transaction_date, coalesce(ev.bf, 0)::INTEGER AS is_black_friday,
       coalesce(ev.ss, 0)::INTEGER AS is_summer_solstice
FROM clean c LEFT JOIN ev ON ev.date = c.transaction_date
