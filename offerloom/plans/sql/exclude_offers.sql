-- offers dropped by article exclusions
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), r AS (SELECT upper(trim(category_type)) AS t, category_cd AS code, upper(trim(include_or_exclude)) AS io, exclusion_type,
       [season_month_1, season_month_2, season_month_3, season_month_4, season_month_5, season_month_6, season_month_7, season_month_8, season_month_9, season_month_10, season_month_11, season_month_12] AS season_months
       FROM category_rules WHERE upper(trim(include_or_exclude)) IN ('INCLUDE', 'EXCLUDE')), arts AS (SELECT article_nbr, ah4_cd, ah5_cd FROM cur),
mt AS (
  SELECT a.article_nbr, r.*, CASE r.t WHEN 'ARTICLE' THEN 0 WHEN 'AH5' THEN 1 ELSE 2 END AS lvl FROM arts a JOIN r ON
    (r.t = 'ARTICLE' AND TRY_CAST(a.article_nbr AS BIGINT) = r.code) OR (r.t = 'AH5' AND TRY_CAST(a.ah5_cd AS BIGINT) = r.code) OR (r.t = 'AH4' AND TRY_CAST(a.ah4_cd AS BIGINT) = r.code)
), dec AS (SELECT * FROM (SELECT *, min(lvl) OVER (PARTITION BY article_nbr) AS best FROM mt) WHERE lvl = best),
pick AS (SELECT article_nbr, t, max(CASE WHEN io = 'INCLUDE' THEN 1 ELSE 0 END) OVER (PARTITION BY article_nbr) AS inc,
         row_number() OVER (PARTITION BY article_nbr ORDER BY exclusion_type NULLS LAST, season_months) AS rk, exclusion_type, season_months FROM dec),
inh AS (SELECT a.article_nbr, p.t AS level, CASE WHEN p.inc = 0 THEN 1 ELSE 0 END AS excluded,
        CASE WHEN p.inc = 0 THEN p.exclusion_type END AS exclusion_type, CASE WHEN p.inc = 0 THEN p.season_months END AS season_months
        FROM arts a LEFT JOIN pick p ON p.article_nbr = a.article_nbr AND p.rk = 1), od AS (SELECT DISTINCT * FROM offers),
al AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS article_nbr FROM (SELECT *, unnest(string_split(coalesce(article_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
hl AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS ah5_cd FROM (SELECT *, unnest(string_split(coalesce(ah5_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
arows AS (SELECT al.cpn_nbr, al.cpn_type, al.cpn_dollar_off, al.article_nbr, cur.ah4_cd, cur.ah5_cd, CASE WHEN cur.article_nbr IS NULL THEN 0 ELSE 1 END AS known FROM al LEFT JOIN cur USING (article_nbr)),
low AS (SELECT article_nbr, min(extended_unit_prc_amt) AS low FROM basket_lines WHERE extended_unit_prc_amt > 0 GROUP BY 1),
olow AS (SELECT a.cpn_nbr, min(low.low) AS low FROM arows a JOIN low USING (article_nbr) WHERE a.known = 1 GROUP BY 1),
cat AS (
  SELECT cpn_nbr, cpn_type, article_nbr, ah4_cd, ah5_cd, known, cpn_dollar_off FROM arows
  UNION ALL SELECT cpn_nbr, cpn_type, NULL, NULL, ah5_cd, 1, cpn_dollar_off FROM hl
), catalog AS (SELECT cat.cpn_nbr, cat.cpn_type, cat.article_nbr, cat.ah4_cd, cat.ah5_cd, CAST(cat.known AS INTEGER) AS known, cat.cpn_dollar_off / olow.low AS discount_share FROM cat LEFT JOIN olow USING (cpn_nbr)), oa AS (
  SELECT cpn_nbr, article_nbr FROM catalog WHERE known = 1 AND article_nbr IS NOT NULL
  UNION SELECT c.cpn_nbr, cur.article_nbr FROM catalog c JOIN cur ON cur.ah5_cd = c.ah5_cd WHERE c.article_nbr IS NULL
), bad AS (SELECT oa.cpn_nbr, min(inh.exclusion_type) AS reason FROM oa JOIN inh USING (article_nbr) WHERE inh.exclusion_type IN ('BANNED', 'REGULATED', 'SENSITIVE') GROUP BY 1),
kept AS (SELECT d.cpn_nbr, CASE WHEN bad.reason IS NULL THEN 1 ELSE 0 END AS kept, bad.reason FROM (SELECT DISTINCT cpn_nbr FROM offers) d LEFT JOIN bad USING (cpn_nbr))
SELECT * FROM kept
