-- weighted member trips on each offer's articles
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), ml AS (SELECT lb.*, cur.ah4_cd, cur.ah5_cd FROM lb LEFT JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL), yl AS (SELECT * FROM ml WHERE purch_dt > DATE '2019-06-29' - 365 AND purch_dt <= DATE '2019-06-29'), mpt AS (
  SELECT mbrshp_sid, level, code, count(DISTINCT purch_hdr_id) AS trips, CAST(DATE '2019-06-29' - max(purch_dt) AS INTEGER) AS days_since_last FROM (
    SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'article' AS level, article_nbr AS code FROM yl WHERE sales_qty > 0
    UNION ALL SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'ah5', ah5_cd FROM yl WHERE sales_qty > 0
    UNION ALL SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'ah4', ah4_cd FROM yl WHERE sales_qty > 0) WHERE code IS NOT NULL GROUP BY ALL), pop AS (
  SELECT lb.purch_hdr_id, lb.purch_dtl_id, lb.mbrshp_sid, lb.purch_dt, lb.article_nbr, lb.qty_in_units, lb.extended_prc_amt
  FROM lb JOIN members m ON m.mbrshp_sid = lb.mbrshp_sid
  WHERE lb.mc_cd IS NOT NULL AND lb.mc_cd NOT IN ('990000101', '990000102') AND m.mbrshp_nbr IS NOT NULL AND NOT starts_with(m.mbrshp_nbr, '99')
), capped AS (SELECT mbrshp_sid FROM pop GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(extended_prc_amt) >= 500000),
pl AS (SELECT * FROM pop WHERE mbrshp_sid NOT IN (SELECT mbrshp_sid FROM capped)), pc AS (SELECT pl.*, cur.ah5_cd FROM pl JOIN cur USING (article_nbr) WHERE cur.ah5_cd IS NOT NULL), yrs AS (SELECT year(purch_dt) AS y FROM pl GROUP BY 1 HAVING count(CASE WHEN month(purch_dt) = 1 THEN 1 END) > 0 AND count(CASE WHEN month(purch_dt) = 12 THEN 1 END) > 0),
md AS (SELECT m AS month, sum(day(last_day(make_date(y, m, 1)))) AS mdays FROM yrs, (SELECT unnest(range(1, 13)) AS m) GROUP BY m),
yd AS (SELECT sum(mdays) AS ydays FROM md),
u AS (SELECT ah5_cd, month(purch_dt) AS month, sum(qty_in_units) AS units FROM pc WHERE year(purch_dt) IN (SELECT y FROM yrs) GROUP BY ALL),
cats AS (SELECT DISTINCT ah5_cd FROM u),
si AS (SELECT c.ah5_cd, CAST(md.month AS INTEGER) AS month, coalesce(u.units, 0) AS units, md.mdays, yd.ydays, sum(coalesce(u.units, 0)) OVER (PARTITION BY c.ah5_cd) AS yunits
       FROM cats c CROSS JOIN md CROSS JOIN yd LEFT JOIN u ON u.ah5_cd = c.ah5_cd AND u.month = md.month),
idx AS (SELECT ah5_cd, month, (CAST(units AS DOUBLE) / mdays) / nullif(CAST(yunits AS DOUBLE) / ydays, 0) AS season_index FROM si), od AS (SELECT DISTINCT * FROM offers),
al AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS article_nbr FROM (SELECT *, unnest(string_split(coalesce(article_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
hl AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS ah5_cd FROM (SELECT *, unnest(string_split(coalesce(ah5_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
arows AS (SELECT al.cpn_nbr, al.cpn_type, al.cpn_dollar_off, al.article_nbr, cur.ah4_cd, cur.ah5_cd, CASE WHEN cur.article_nbr IS NULL THEN 0 ELSE 1 END AS known FROM al LEFT JOIN cur USING (article_nbr)),
low AS (SELECT article_nbr, min(extended_unit_prc_amt) AS low FROM basket_lines WHERE extended_unit_prc_amt > 0 GROUP BY 1),
olow AS (SELECT a.cpn_nbr, min(low.low) AS low FROM arows a JOIN low USING (article_nbr) WHERE a.known = 1 GROUP BY 1),
cat AS (
  SELECT cpn_nbr, cpn_type, article_nbr, ah4_cd, ah5_cd, known, cpn_dollar_off FROM arows
  UNION ALL SELECT cpn_nbr, cpn_type, NULL, NULL, ah5_cd, 1, cpn_dollar_off FROM hl
), catalog AS (SELECT cat.cpn_nbr, cat.cpn_type, cat.article_nbr, cat.ah4_cd, cat.ah5_cd, CAST(cat.known AS INTEGER) AS known, cat.cpn_dollar_off / olow.low AS discount_share FROM cat LEFT JOIN olow USING (cpn_nbr)), sc AS (SELECT ah5_cd, scaled FROM (SELECT ah5_cd, month, CASE WHEN season_index IS NULL THEN NULL ELSE least(greatest(season_index, 0.1), 1.5) END AS cl FROM idx) x,
        LATERAL (SELECT x.cl / (SELECT avg(CASE WHEN season_index IS NULL THEN NULL ELSE least(greatest(season_index, 0.1), 1.5) END) FROM idx) AS scaled) WHERE month = 6),
cd AS (SELECT DISTINCT mbrshp_sid, ah5_cd, purch_dt FROM pc),
cg AS (SELECT ah5_cd, purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid, ah5_cd ORDER BY purch_dt) AS gap FROM cd),
td AS (SELECT DISTINCT mbrshp_sid, purch_dt FROM pl),
tg AS (SELECT avg(gap) AS trip_gap FROM (SELECT purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid ORDER BY purch_dt) AS gap FROM td)),
cyc AS (SELECT ah5_cd, tg.trip_gap / nullif(avg(gap), 0) AS cycle_index FROM cg, tg GROUP BY ah5_cd, tg.trip_gap),
oaw AS (SELECT c.cpn_nbr, c.article_nbr, 0.8 * coalesce(sc.scaled, 1) + 0.2 * coalesce(cyc.cycle_index, 1) AS wt,
       (SELECT any_value(cpn_qty_threshold) FROM offers WHERE offers.cpn_nbr = c.cpn_nbr) AS thr
       FROM catalog c LEFT JOIN sc USING (ah5_cd) LEFT JOIN cyc USING (ah5_cd) WHERE c.known = 1 AND c.article_nbr IS NOT NULL),
aff AS (SELECT m.mbrshp_sid, oaw.cpn_nbr, sum(m.trips) AS trips, sum(m.trips * oaw.wt) / CASE WHEN any_value(oaw.thr) IS NULL OR any_value(oaw.thr) = 0 THEN 1 ELSE any_value(oaw.thr) END AS adjusted_trips,
        CAST(min(m.days_since_last) AS INTEGER) AS days_since_last
        FROM mpt m JOIN oaw ON m.level = 'article' AND m.code = oaw.article_nbr GROUP BY ALL HAVING sum(m.trips) > 0)
SELECT * FROM aff
