-- monthly CO2 with empty months taken from the next observed month
WITH d AS (SELECT DISTINCT station, ts, co2 FROM co2_readings),
m AS (SELECT station, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month, avg(co2) AS co2,
             count(co2)::BIGINT AS n_readings FROM d GROUP BY 1, 2),
b AS (SELECT station, min(month) AS lo, max(month) AS hi FROM m GROUP BY station),
s AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b),
r AS (SELECT s.station, s.month, m.co2, coalesce(m.n_readings, 0)::BIGINT AS n_readings
      FROM s LEFT JOIN m ON m.station = s.station AND m.month = s.month),
bf AS (SELECT station, month, co2 AS raw,
              first_value(co2 IGNORE NULLS) OVER (PARTITION BY station ORDER BY month
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS co2 FROM r)
SELECT station, month, co2, (raw IS NULL AND co2 IS NOT NULL) AS filled FROM bf
