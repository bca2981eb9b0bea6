-- exclusion rules pushed down to articles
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
        FROM arts a LEFT JOIN pick p ON p.article_nbr = a.article_nbr AND p.rk = 1)
SELECT article_nbr, level, CAST(coalesce(excluded, 0) AS INTEGER) AS excluded, exclusion_type, season_months FROM inh
