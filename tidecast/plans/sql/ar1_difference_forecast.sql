-- ARIMA(1,1,0) with constant by least squares on differences, forecast recursively
WITH RECURSIVE m AS (SELECT series_id, date_trunc('month', month)::DATE AS t, max(total_passengers) AS v
           FROM passenger_months GROUP BY 1, 2),
b AS (SELECT series_id, min(t) AS lo, max(t) AS hi FROM m GROUP BY series_id),
s AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS t FROM b),
f AS (SELECT s.series_id, s.t,
             first_value(m.v IGNORE NULLS) OVER (PARTITION BY s.series_id ORDER BY s.t
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS total_passengers
      FROM s LEFT JOIN m ON m.series_id = s.series_id AND m.t = s.t),
reg AS (SELECT series_id, t, total_passengers, total_passengers::DOUBLE AS y,
               row_number() OVER (PARTITION BY series_id ORDER BY t) AS pos,
               count(*) OVER (PARTITION BY series_id) AS n
        FROM f WHERE total_passengers IS NOT NULL),
hold AS (SELECT * FROM reg WHERE n > 120 AND pos <= 144),
z AS (SELECT series_id, pos, y - lag(y) OVER (PARTITION BY series_id ORDER BY pos) AS z FROM hold),
zz AS (SELECT series_id, pos, z, lag(z) OVER (PARTITION BY series_id ORDER BY pos) AS zp FROM z),
fit AS (SELECT series_id, regr_slope(z, zp) AS phi, regr_intercept(z, zp) AS c
        FROM zz WHERE pos BETWEEN 3 AND 120 GROUP BY series_id),
rec AS (
  SELECT f.series_id, 0 AS h, z.z AS zf, y.y AS yf FROM fit f
    JOIN zz z ON z.series_id = f.series_id AND z.pos = 120
    JOIN hold y ON y.series_id = f.series_id AND y.pos = 120
  UNION ALL
  SELECT r.series_id, r.h + 1, f.c + f.phi * r.zf, r.yf + f.c + f.phi * r.zf
  FROM rec r JOIN fit f ON f.series_id = r.series_id WHERE r.h < 24),
p AS (SELECT h.series_id, h.t AS month, h.y AS total_passengers, r.yf AS yhat
      FROM hold h JOIN rec r ON r.series_id = h.series_id AND r.h = h.pos - 120 WHERE h.pos > 120)
SELECT series_id, month, total_passengers, yhat,
       avg(abs(yhat - total_passengers)) OVER (PARTITION BY series_id) AS mae FROM p
