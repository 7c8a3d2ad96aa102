-- mean seasonal and residual component per station
WITH d AS (SELECT DISTINCT station, ts, co2 FROM co2_readings),
m AS (SELECT station, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month, avg(co2) AS co2,
             count(co2)::BIGINT AS n_readings FROM d GROUP BY 1, 2),
b AS (SELECT station, min(month) AS lo, max(month) AS hi FROM m GROUP BY station),
s AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b),
r AS (SELECT s.station, s.month, m.co2, coalesce(m.n_readings, 0)::BIGINT AS n_readings
      FROM s LEFT JOIN m ON m.station = s.station AND m.month = s.month),
bf AS (SELECT station, month, co2 AS raw,
              first_value(co2 IGNORE NULLS) OVER (PARTITION BY station ORDER BY month
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS co2 FROM r),
y AS (SELECT station, month, co2 FROM bf WHERE co2 IS NOT NULL),
y2 AS (SELECT * FROM y WHERE station IN (SELECT station FROM y GROUP BY station HAVING count(*) >= 24)),
t AS (SELECT station, month, co2,
             CASE WHEN lag(co2, 6) OVER w IS NOT NULL AND lead(co2, 6) OVER w IS NOT NULL THEN
               (0.5 * lag(co2, 6) OVER w + sum(co2) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                + 0.5 * lead(co2, 6) OVER w) / 12.0 END AS trend
      FROM y2 WINDOW w AS (PARTITION BY station ORDER BY month)),
pm AS (SELECT station, month(month) AS ph, avg(co2 - trend) AS m FROM t GROUP BY 1, 2),
adj AS (SELECT station, avg(m) AS a FROM pm GROUP BY station),
dec AS (SELECT t.station, t.month, t.co2, t.trend, pm.m - adj.a AS seasonal,
               t.co2 - t.trend - (pm.m - adj.a) AS resid
        FROM t JOIN pm ON pm.station = t.station AND pm.ph = month(t.month) JOIN adj ON adj.station = t.station)
SELECT station, round_even(avg(seasonal), 4) AS seasonal_mean, round_even(avg(resid), 4) AS resid_mean
FROM dec GROUP BY station
