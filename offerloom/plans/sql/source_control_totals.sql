-- daily control totals of basket lines
SELECT purch_dt,
  coalesce(sum(extended_prc_amt), 0) AS total_sales, count(DISTINCT purch_hdr_id) AS total_trips, count(*) AS total_lines,
  coalesce(sum(CASE WHEN sales_ctgry_cd = '01' THEN extended_prc_amt END), 0) AS fuel_sales,
  count(DISTINCT CASE WHEN sales_ctgry_cd = '01' THEN purch_hdr_id END) AS fuel_trips,
  count(CASE WHEN sales_ctgry_cd = '01' THEN 1 END) AS fuel_lines,
  coalesce(sum(CASE WHEN sales_ctgry_cd IS DISTINCT FROM '01' THEN extended_prc_amt END), 0) AS nonfuel_sales,
  count(DISTINCT CASE WHEN sales_ctgry_cd IS DISTINCT FROM '01' THEN purch_hdr_id END) AS nonfuel_trips,
  count(CASE WHEN sales_ctgry_cd IS DISTINCT FROM '01' THEN 1 END) AS nonfuel_lines
FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY purch_dt
