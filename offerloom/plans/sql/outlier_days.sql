-- last seven days against the same weekday over the prior year
WITH d AS (SELECT purch_dt, sum(extended_prc_amt) AS s FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY purch_dt),
r AS (SELECT * FROM d WHERE purch_dt > (SELECT max(purch_dt) FROM d) - 7),
e AS (SELECT r.purch_dt, r.s, avg(h.s) AS expected FROM r LEFT JOIN d h ON h.purch_dt BETWEEN r.purch_dt - 365 AND r.purch_dt - 1 AND dayofweek(h.purch_dt) = dayofweek(r.purch_dt) GROUP BY ALL)
SELECT 'outlier_day' AS "check", strftime(purch_dt, '%Y-%m-%d') AS subject, CAST(s / nullif(expected, 0) - 1 AS DOUBLE) AS observed, CAST(expected AS DOUBLE) AS expected, CAST(CASE WHEN coalesce(abs(s / nullif(expected, 0) - 1) <= 0.05, false) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM e
