-- trips per member and product at three levels
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), ml AS (SELECT lb.*, cur.ah4_cd, cur.ah5_cd FROM lb LEFT JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL), yl AS (SELECT * FROM ml WHERE purch_dt > DATE '2019-06-29' - 365 AND purch_dt <= DATE '2019-06-29'), mpt AS (
  SELECT mbrshp_sid, level, code, count(DISTINCT purch_hdr_id) AS trips, CAST(DATE '2019-06-29' - max(purch_dt) AS INTEGER) AS days_since_last FROM (
    SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'article' AS level, article_nbr AS code FROM yl WHERE sales_qty > 0
    UNION ALL SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'ah5', ah5_cd FROM yl WHERE sales_qty > 0
    UNION ALL SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'ah4', ah4_cd FROM yl WHERE sales_qty > 0) WHERE code IS NOT NULL GROUP BY ALL)
SELECT * FROM mpt
