-- multiplicative decomposition of every route's regular series
WITH m AS (SELECT series_id, date_trunc('month', month)::DATE AS t, max(total_passengers) AS v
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
ok AS (SELECT * FROM reg WHERE series_id IN (SELECT series_id FROM reg GROUP BY series_id
                                             HAVING count(*) >= 24 AND min(y) > 0)),
t AS (SELECT series_id, t, total_passengers, y,
             CASE WHEN lag(y, 6) OVER w IS NOT NULL AND lead(y, 6) OVER w IS NOT NULL THEN
               (0.5 * lag(y, 6) OVER w + sum(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                + 0.5 * lead(y, 6) OVER w) / 12.0 END AS trend
      FROM ok WINDOW w AS (PARTITION BY series_id ORDER BY t)),
pm AS (SELECT series_id, month(t) AS ph, avg(y / trend) AS m FROM t GROUP BY 1, 2),
adj AS (SELECT series_id, avg(m) AS a FROM pm GROUP BY series_id)
SELECT t.series_id, t.t AS month, t.total_passengers, t.trend, pm.m / adj.a AS seasonal,
       t.y / (t.trend * (pm.m / adj.a)) AS resid
FROM t JOIN pm ON pm.series_id = t.series_id AND pm.ph = month(t.t) JOIN adj ON adj.series_id = t.series_id
