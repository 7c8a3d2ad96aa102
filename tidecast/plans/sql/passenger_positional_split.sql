-- observed months numbered per route; the first 120 are training
WITH m AS (SELECT series_id, date_trunc('month', month)::DATE AS month, max(total_passengers) AS total_passengers
           FROM passenger_months GROUP BY 1, 2 HAVING max(total_passengers) IS NOT NULL)
SELECT series_id, month, total_passengers, position,
       CASE WHEN position <= 120 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month)::INTEGER AS position FROM m)
