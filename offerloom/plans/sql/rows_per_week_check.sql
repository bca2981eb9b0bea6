-- weekly basket counts against the mean
WITH wk AS (SELECT (CAST(date_trunc('week', purch_dt + 1) AS DATE) + 5) AS week_end, count(*) AS trips, sum(tot_sales_amt) AS sales FROM (SELECT DISTINCT * FROM baskets) GROUP BY 1), m AS (SELECT avg(trips) AS m FROM wk)
SELECT 'rows_per_key' AS "check", strftime(week_end, '%Y-%m-%d') AS subject, CAST(trips AS DOUBLE) AS observed, CAST(m.m AS DOUBLE) AS expected, CAST(CASE WHEN abs(trips / m.m - 1) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM wk, m
