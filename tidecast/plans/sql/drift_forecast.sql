-- random walk with drift over each route's 24-month holdout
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
p AS (SELECT h.series_id, h.t AS month, h.y AS total_passengers,
             e.y + (h.pos - 120) * (e.y - s.y) / 119.0 AS yhat
      FROM hold h JOIN hold e ON e.series_id = h.series_id AND e.pos = 120
                  JOIN hold s ON s.series_id = h.series_id AND s.pos = 1
      WHERE h.pos > 120)
SELECT series_id, month, total_passengers, yhat,
       avg(abs(yhat - total_passengers)) OVER (PARTITION BY series_id) AS mae FROM p
