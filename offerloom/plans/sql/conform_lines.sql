-- conformed basket lines
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1)
SELECT lb.purch_hdr_id, lb.purch_dtl_id, lb.mbrshp_sid, lb.site_nbr, lb.purch_dt, lb.week_end, lb.article_nbr, cur.ah4_cd, cur.ah5_cd, lb.mc_cd, lb.sales_ctgry_cd, lb.sales_qty,
  CASE WHEN lb.discount_type_cd = 'ZECM' AND lb.sales_ctgry_cd = '03' THEN 0.0 ELSE lb.extended_prc_amt END AS extended_prc_amt,
  lb.reduction_amt, lb.discount_type_cd, lb.return_ind, lb.offer_id
FROM lb LEFT JOIN cur USING (article_nbr)
