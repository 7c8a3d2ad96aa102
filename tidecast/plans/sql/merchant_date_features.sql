-- extended calendar features of every clean merchant row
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
SELECT merchant_id, transaction_date, Total_Transaction, Total_Paid,
       month(d)::INTEGER AS month, day(d)::INTEGER AS day_of_month, dayofyear(d)::INTEGER AS day_of_year,
       week(d)::INTEGER AS week_of_year, (isodow(d) - 1)::INTEGER AS day_of_week, year(d)::INTEGER AS year,
       (isodow(d) >= 5)::INTEGER AS is_wknd, (day(d) = 1)::INTEGER AS is_month_start,
       (d = last_day(d))::INTEGER AS is_month_end, quarter(d)::INTEGER AS quarter,
       (d = date_trunc('quarter', d))::INTEGER AS is_quarter_start,
       (date_trunc('quarter', d + 1) = d + 1)::INTEGER AS is_quarter_end,
       (d = date_trunc('year', d))::INTEGER AS is_year_start,
       (date_trunc('year', d + 1) = d + 1)::INTEGER AS is_year_end
FROM (SELECT *, transaction_date AS d FROM clean)
