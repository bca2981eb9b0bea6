-- weekly totals by z-score
WITH wk AS (SELECT (CAST(date_trunc('week', purch_dt + 1) AS DATE) + 5) AS week_end, count(*) AS trips, sum(tot_sales_amt) AS sales FROM (SELECT DISTINCT * FROM baskets) GROUP BY 1), st AS (SELECT avg(trips) AS mt, stddev_samp(trips) AS st, avg(sales) AS ms, stddev_samp(sales) AS ss FROM wk)
SELECT 'trips' AS "check", strftime(week_end, '%Y-%m-%d') AS subject, CAST((trips - mt) / greatest(coalesce(st, 0), 0.001) AS DOUBLE) AS observed, CAST(3 AS DOUBLE) AS expected, CAST(CASE WHEN abs((trips - mt) / greatest(coalesce(st, 0), 0.001)) <= 3 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM wk, st
UNION ALL SELECT 'sales' AS "check", strftime(week_end, '%Y-%m-%d') AS subject, CAST((sales - ms) / greatest(coalesce(ss, 0), 0.001) AS DOUBLE) AS observed, CAST(3 AS DOUBLE) AS expected, CAST(CASE WHEN abs((sales - ms) / greatest(coalesce(ss, 0), 0.001)) <= 3 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM wk, st
