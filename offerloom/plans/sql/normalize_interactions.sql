-- normalised member-category trips
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), pop AS (
  SELECT lb.purch_hdr_id, lb.purch_dtl_id, lb.mbrshp_sid, lb.purch_dt, lb.article_nbr, lb.qty_in_units, lb.extended_prc_amt
  FROM lb JOIN members m ON m.mbrshp_sid = lb.mbrshp_sid
  WHERE lb.mc_cd IS NOT NULL AND lb.mc_cd NOT IN ('990000101', '990000102') AND m.mbrshp_nbr IS NOT NULL AND NOT starts_with(m.mbrshp_nbr, '99')
), capped AS (SELECT mbrshp_sid FROM pop GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(extended_prc_amt) >= 500000),
pl AS (SELECT * FROM pop WHERE mbrshp_sid NOT IN (SELECT mbrshp_sid FROM capped)), pc AS (SELECT pl.*, cur.ah5_cd FROM pl JOIN cur USING (article_nbr) WHERE cur.ah5_cd IS NOT NULL),
x AS (SELECT lb.*, cur.ah5_cd FROM lb JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL AND cur.ah5_cd IS NOT NULL
      AND lb.sales_ctgry_cd = '03' AND lb.sales_qty > 0 AND lb.qty_in_units > 0 AND lb.purch_dt > DATE '2019-06-29' - 364 AND lb.purch_dt <= DATE '2019-06-29'),
top AS (SELECT ah5_cd FROM (SELECT ah5_cd, row_number() OVER (ORDER BY sum(coalesce(extended_prc_amt, 0)) DESC, ah5_cd) AS rk FROM x GROUP BY ah5_cd) WHERE rk <= 1000),
el AS (SELECT DISTINCT mbrshp_sid FROM members WHERE mbrshp_nbr IS NOT NULL AND NOT starts_with(mbrshp_nbr, '99')),
im AS (SELECT mbrshp_sid, ah5_cd, count(DISTINCT purch_hdr_id) AS trips FROM x WHERE ah5_cd IN (SELECT ah5_cd FROM top) AND mbrshp_sid IN (SELECT mbrshp_sid FROM el) GROUP BY ALL),
cd AS (SELECT DISTINCT mbrshp_sid, ah5_cd, purch_dt FROM pc),
cyc AS (SELECT ah5_cd, avg(gap) AS cycle_days FROM (SELECT ah5_cd, purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid, ah5_cd ORDER BY purch_dt) AS gap FROM cd) GROUP BY 1),
v1 AS (SELECT im.*, CASE WHEN cyc.cycle_days IS NULL OR cyc.cycle_days = 0 THEN CAST(trips AS DOUBLE) ELSE trips / (365.0 / cyc.cycle_days) END AS v1 FROM im LEFT JOIN cyc USING (ah5_cd)),
v2 AS (SELECT *, v1 / avg(v1) OVER (PARTITION BY mbrshp_sid) AS v2, count(*) OVER (PARTITION BY ah5_cd) AS n FROM v1),
v3 AS (SELECT *, v2 / (n / (SELECT avg(c) FROM (SELECT count(*) AS c FROM im GROUP BY ah5_cd))) AS v3 FROM v2),
mm AS (SELECT avg(v3) AS m FROM v3)
SELECT mbrshp_sid, ah5_cd, CASE WHEN v3 < m - 2 * m THEN m - 2 * m WHEN v3 > m + 2 * m THEN m + 2 * m ELSE v3 END AS value FROM v3, mm
