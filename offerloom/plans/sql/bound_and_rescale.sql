-- clamped and rescaled seasonality
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), pop AS (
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
idx AS (SELECT ah5_cd, month, (CAST(units AS DOUBLE) / mdays) / nullif(CAST(yunits AS DOUBLE) / ydays, 0) AS season_index FROM si),
c AS (SELECT ah5_cd, month, CASE WHEN season_index IS NULL THEN NULL ELSE least(greatest(season_index, 0.1), 1.5) END AS clamped FROM idx)
SELECT ah5_cd, month, clamped, clamped / (SELECT avg(clamped) FROM c) AS scaled FROM c
