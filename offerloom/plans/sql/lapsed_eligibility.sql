-- members eligible for lapsed-category offers
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), ml AS (SELECT lb.*, cur.ah4_cd, cur.ah5_cd FROM lb LEFT JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL), od AS (SELECT DISTINCT * FROM offers),
al AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS article_nbr FROM (SELECT *, unnest(string_split(coalesce(article_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
hl AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS ah5_cd FROM (SELECT *, unnest(string_split(coalesce(ah5_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
arows AS (SELECT al.cpn_nbr, al.cpn_type, al.cpn_dollar_off, al.article_nbr, cur.ah4_cd, cur.ah5_cd, CASE WHEN cur.article_nbr IS NULL THEN 0 ELSE 1 END AS known FROM al LEFT JOIN cur USING (article_nbr)),
low AS (SELECT article_nbr, min(extended_unit_prc_amt) AS low FROM basket_lines WHERE extended_unit_prc_amt > 0 GROUP BY 1),
olow AS (SELECT a.cpn_nbr, min(low.low) AS low FROM arows a JOIN low USING (article_nbr) WHERE a.known = 1 GROUP BY 1),
cat AS (
  SELECT cpn_nbr, cpn_type, article_nbr, ah4_cd, ah5_cd, known, cpn_dollar_off FROM arows
  UNION ALL SELECT cpn_nbr, cpn_type, NULL, NULL, ah5_cd, 1, cpn_dollar_off FROM hl
), catalog AS (SELECT cat.cpn_nbr, cat.cpn_type, cat.article_nbr, cat.ah4_cd, cat.ah5_cd, CAST(cat.known AS INTEGER) AS known, cat.cpn_dollar_off / olow.low AS discount_share FROM cat LEFT JOIN olow USING (cpn_nbr)),
lo AS (SELECT DISTINCT cpn_nbr, closure_window FROM offers WHERE closure_window IS NOT NULL),
oc AS (SELECT DISTINCT c.cpn_nbr, c.ah5_cd, lo.closure_window FROM catalog c JOIN lo USING (cpn_nbr) WHERE c.ah5_cd IS NOT NULL),
blocked AS (SELECT DISTINCT oc.cpn_nbr, ml.mbrshp_sid FROM ml JOIN oc USING (ah5_cd)
            WHERE ml.qty_in_units > 0 AND ml.purch_dt <= DATE '2019-06-29' AND ml.purch_dt > DATE '2019-06-29' - CAST(7 * oc.closure_window AS INTEGER)),
act AS (SELECT DISTINCT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29')
SELECT lo.cpn_nbr, act.mbrshp_sid FROM lo CROSS JOIN act WHERE (lo.cpn_nbr, act.mbrshp_sid) NOT IN (SELECT (cpn_nbr, mbrshp_sid) FROM blocked)
