-- per catalog offer usage in experiment 9008
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), od AS (SELECT DISTINCT * FROM offers),
al AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS article_nbr FROM (SELECT *, unnest(string_split(coalesce(article_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
hl AS (SELECT DISTINCT cpn_nbr, cpn_type, cpn_dollar_off, trim(x) AS ah5_cd FROM (SELECT *, unnest(string_split(coalesce(ah5_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
arows AS (SELECT al.cpn_nbr, al.cpn_type, al.cpn_dollar_off, al.article_nbr, cur.ah4_cd, cur.ah5_cd, CASE WHEN cur.article_nbr IS NULL THEN 0 ELSE 1 END AS known FROM al LEFT JOIN cur USING (article_nbr)),
low AS (SELECT article_nbr, min(extended_unit_prc_amt) AS low FROM basket_lines WHERE extended_unit_prc_amt > 0 GROUP BY 1),
olow AS (SELECT a.cpn_nbr, min(low.low) AS low FROM arows a JOIN low USING (article_nbr) WHERE a.known = 1 GROUP BY 1),
cat AS (
  SELECT cpn_nbr, cpn_type, article_nbr, ah4_cd, ah5_cd, known, cpn_dollar_off FROM arows
  UNION ALL SELECT cpn_nbr, cpn_type, NULL, NULL, ah5_cd, 1, cpn_dollar_off FROM hl
), catalog AS (SELECT cat.cpn_nbr, cat.cpn_type, cat.article_nbr, cat.ah4_cd, cat.ah5_cd, CAST(cat.known AS INTEGER) AS known, cat.cpn_dollar_off / olow.low AS discount_share FROM cat LEFT JOIN olow USING (cpn_nbr)),
base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
o AS (SELECT DISTINCT cpn_nbr FROM offers WHERE experiment_id = 9008),
u AS (SELECT cpn_nbr, count(*) AS impressions, avg(CASE WHEN pool_type = 'backfill' THEN 1.0 ELSE 0.0 END) AS fallback_share, avg(slot_nbr) AS mean_slot FROM base WHERE cpn_nbr IS NOT NULL GROUP BY 1),
a AS (SELECT cpn_nbr, count(DISTINCT article_nbr) AS articles, min(article_nbr) AS sample_article FROM catalog WHERE article_nbr IS NOT NULL GROUP BY 1)
SELECT o.cpn_nbr, coalesce(u.impressions, 0) AS impressions, u.fallback_share, u.mean_slot, coalesce(a.articles, 0) AS articles, a.sample_article
FROM o LEFT JOIN u USING (cpn_nbr) LEFT JOIN a USING (cpn_nbr)
