-- mean purchase gap per category and its index
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), pop AS (
  SELECT lb.purch_hdr_id, lb.purch_dtl_id, lb.mbrshp_sid, lb.purch_dt, lb.article_nbr, lb.qty_in_units, lb.extended_prc_amt
  FROM lb JOIN members m ON m.mbrshp_sid = lb.mbrshp_sid
  WHERE lb.mc_cd IS NOT NULL AND lb.mc_cd NOT IN ('990000101', '990000102') AND m.mbrshp_nbr IS NOT NULL AND NOT starts_with(m.mbrshp_nbr, '99')
), capped AS (SELECT mbrshp_sid FROM pop GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(extended_prc_amt) >= 500000),
pl AS (SELECT * FROM pop WHERE mbrshp_sid NOT IN (SELECT mbrshp_sid FROM capped)), pc AS (SELECT pl.*, cur.ah5_cd FROM pl JOIN cur USING (article_nbr) WHERE cur.ah5_cd IS NOT NULL),
cd AS (SELECT DISTINCT mbrshp_sid, ah5_cd, purch_dt FROM pc),
cg AS (SELECT ah5_cd, purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid, ah5_cd ORDER BY purch_dt) AS gap FROM cd),
td AS (SELECT DISTINCT mbrshp_sid, purch_dt FROM pl),
tg AS (SELECT avg(gap) AS trip_gap FROM (SELECT purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid ORDER BY purch_dt) AS gap FROM td)),
c AS (SELECT ah5_cd, avg(gap) AS cycle_days FROM cg GROUP BY ah5_cd)
SELECT ah5_cd, CAST(cycle_days AS DOUBLE) AS cycle_days, CAST(tg.trip_gap AS DOUBLE) / nullif(cycle_days, 0) AS cycle_index FROM c, tg
