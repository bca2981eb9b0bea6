-- one repeatable random order of kept article offers for everyone
WITH weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1),
r AS (SELECT upper(trim(category_type)) AS t, category_cd AS code, upper(trim(include_or_exclude)) AS io, exclusion_type,
       [season_month_1, season_month_2, season_month_3, season_month_4, season_month_5, season_month_6, season_month_7, season_month_8, season_month_9, season_month_10, season_month_11, season_month_12] AS sm
       FROM category_rules WHERE upper(trim(include_or_exclude)) IN ('INCLUDE', 'EXCLUDE')),
mt AS (SELECT a.article_nbr, r.*, CASE r.t WHEN 'ARTICLE' THEN 0 WHEN 'AH5' THEN 1 ELSE 2 END AS lvl FROM cur a JOIN r ON
    (r.t = 'ARTICLE' AND TRY_CAST(a.article_nbr AS BIGINT) = r.code) OR (r.t = 'AH5' AND TRY_CAST(a.ah5_cd AS BIGINT) = r.code) OR (r.t = 'AH4' AND TRY_CAST(a.ah4_cd AS BIGINT) = r.code)),
dec AS (SELECT * FROM (SELECT *, min(lvl) OVER (PARTITION BY article_nbr) AS best FROM mt) WHERE lvl = best),
ex AS (SELECT article_nbr, min(exclusion_type) FILTER (WHERE io = 'EXCLUDE') AS et, max(CASE WHEN io = 'INCLUDE' THEN 1 ELSE 0 END) AS inc FROM dec GROUP BY 1),
bad AS (SELECT article_nbr FROM ex WHERE inc = 0 AND et IN ('BANNED', 'REGULATED', 'SENSITIVE')),
od AS (SELECT DISTINCT * FROM offers),
al AS (SELECT DISTINCT cpn_nbr, trim(x) AS article_nbr FROM (SELECT *, unnest(string_split(coalesce(article_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
hl AS (SELECT DISTINCT cpn_nbr, trim(x) AS ah5_cd FROM (SELECT *, unnest(string_split(coalesce(ah5_list, ''), ',')) AS x FROM od) WHERE trim(x) <> ''),
oa AS (SELECT cpn_nbr, article_nbr FROM al WHERE article_nbr IN (SELECT article_nbr FROM cur) UNION SELECT hl.cpn_nbr, cur.article_nbr FROM hl JOIN cur USING (ah5_cd)),
dropped AS (SELECT DISTINCT cpn_nbr FROM oa WHERE article_nbr IN (SELECT article_nbr FROM bad)),
o AS (SELECT DISTINCT cpn_nbr FROM offers WHERE experiment_id = 9008 AND cpn_type = 'article' AND cpn_nbr NOT IN (SELECT cpn_nbr FROM dropped)),
ro AS (SELECT cpn_nbr, CAST(row_number() OVER (ORDER BY sha256('42|' || cpn_nbr)) AS INTEGER) AS rank FROM o)
SELECT s.mbrshp_sid, ro.rank, ro.cpn_nbr FROM (SELECT DISTINCT mbrshp_sid FROM spine) s CROSS JOIN ro WHERE ro.rank <= 4
