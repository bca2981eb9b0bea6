-- each line's article and categories from the current item version
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn
                 FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1
), by_gtin AS (
  SELECT gtin_cd, min(article_nbr) AS g_article FROM cur GROUP BY gtin_cd
), l AS (
  SELECT DISTINCT purch_hdr_id, purch_dtl_id, article_nbr, gtin_cd FROM (SELECT DISTINCT * FROM basket_lines)
), r AS (
  SELECT l.purch_hdr_id, l.purch_dtl_id, coalesce(l.article_nbr, g.g_article) AS article_nbr FROM l LEFT JOIN by_gtin g USING (gtin_cd)
)
SELECT r.purch_hdr_id, r.purch_dtl_id, r.article_nbr, cur.ah4_cd, cur.ah5_cd FROM r LEFT JOIN cur USING (article_nbr)
