-- daily line sales against header totals
WITH a AS (SELECT purch_dt, sum(extended_prc_amt) AS ours FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY 1),
b AS (SELECT purch_dt, sum(tot_sales_amt) AS theirs FROM (SELECT DISTINCT * FROM baskets) GROUP BY 1),
j AS (SELECT coalesce(a.purch_dt, b.purch_dt) AS purch_dt, ours, theirs FROM a FULL JOIN b USING (purch_dt)),
r AS (SELECT *, CASE WHEN ours IS NULL OR theirs IS NULL THEN NULL WHEN ours = 0 AND theirs = 0 THEN 0 ELSE abs(2 * (ours - theirs) / (ours + theirs)) END AS rel_diff FROM j)
SELECT purch_dt, ours, theirs, rel_diff, CASE WHEN rel_diff <= 0.001 THEN 1 ELSE 0 END AS matched FROM r
