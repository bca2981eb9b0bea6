-- lines eligible for category profiles
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), pop AS (
  SELECT lb.purch_hdr_id, lb.purch_dtl_id, lb.mbrshp_sid, lb.purch_dt, lb.article_nbr, lb.qty_in_units, lb.extended_prc_amt
  FROM lb JOIN members m ON m.mbrshp_sid = lb.mbrshp_sid
  WHERE lb.mc_cd IS NOT NULL AND lb.mc_cd NOT IN ('990000101', '990000102') AND m.mbrshp_nbr IS NOT NULL AND NOT starts_with(m.mbrshp_nbr, '99')
), capped AS (SELECT mbrshp_sid FROM pop GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(extended_prc_amt) >= 500000),
pl AS (SELECT * FROM pop WHERE mbrshp_sid NOT IN (SELECT mbrshp_sid FROM capped))
SELECT * FROM pl
