WITH parsed AS (
  SELECT _c0, merchant_id, Total_Transaction AS n,
    coalesce(try_strptime(trim(transaction_date), '%Y-%m-%d'), try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S'),
             try_strptime(trim(transaction_date), '%d.%m.%Y'))::DATE AS d
  FROM merchant_payments
), clean AS (
  SELECT merchant_id, d, arg_min(n, _c0) AS n FROM parsed
  WHERE d IS NOT NULL AND merchant_id IS NOT NULL AND n >= 0 GROUP BY ALL
), days AS (
  SELECT DISTINCT lower(trim(event)) AS event, date AS d FROM calendar_events
), usual AS (
  SELECT c.merchant_id, c.d, c.n, avg(o.n) AS usual
  FROM clean c JOIN clean o ON o.merchant_id = c.merchant_id
    AND abs(o.d - c.d) IN (7, 14, 21, 28) AND o.d NOT IN (SELECT d FROM days WHERE d IS NOT NULL)
  WHERE c.d IN (SELECT d FROM days) GROUP BY ALL
)
SELECT merchant_id, event, year(u.d)::INT AS year, count(*) AS n_days, sum(n)::BIGINT AS actual, sum(usual) AS expected,
  CASE WHEN sum(usual) <> 0 THEN sum(n) / sum(usual) - 1 END AS uplift
FROM usual u JOIN days USING (d) GROUP BY merchant_id, event, year(u.d)
