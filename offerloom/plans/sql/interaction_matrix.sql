-- member x top fine category trips, sales and units
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1),
x AS (SELECT lb.*, cur.ah5_cd FROM lb JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL AND cur.ah5_cd IS NOT NULL
      AND lb.sales_ctgry_cd = '03' AND lb.sales_qty > 0 AND lb.qty_in_units > 0 AND lb.purch_dt > DATE '2019-06-29' - 364 AND lb.purch_dt <= DATE '2019-06-29'),
top AS (SELECT ah5_cd FROM (SELECT ah5_cd, row_number() OVER (ORDER BY sum(coalesce(extended_prc_amt, 0)) DESC, ah5_cd) AS rk FROM x GROUP BY ah5_cd) WHERE rk <= 1000),
el AS (SELECT DISTINCT mbrshp_sid FROM members WHERE mbrshp_nbr IS NOT NULL AND NOT starts_with(mbrshp_nbr, '99'))
SELECT mbrshp_sid, ah5_cd, count(DISTINCT purch_hdr_id) AS trips, sum(extended_prc_amt) AS sales, sum(qty_in_units) AS units
FROM x WHERE ah5_cd IN (SELECT ah5_cd FROM top) AND mbrshp_sid IN (SELECT mbrshp_sid FROM el) GROUP BY ALL
