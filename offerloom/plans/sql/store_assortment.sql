-- dense store x fine-category grid over the year to 2019-06-29
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn
                 FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1
), b AS (SELECT DISTINCT purch_hdr_id, site_nbr, purch_dt FROM (SELECT DISTINCT * FROM baskets)
         WHERE purch_dt > DATE '2019-06-29' - 365 AND purch_dt <= DATE '2019-06-29'),
stores AS (SELECT DISTINCT site_nbr FROM b), cats AS (SELECT DISTINCT ah5_cd FROM item_master WHERE ah5_cd IS NOT NULL),
s AS (
  SELECT b.site_nbr, cur.ah5_cd, sum(coalesce(l.extended_prc_amt, 0)) AS sales
  FROM (SELECT DISTINCT * FROM basket_lines) l JOIN b USING (purch_hdr_id) JOIN cur USING (article_nbr)
  WHERE cur.ah5_cd IS NOT NULL GROUP BY ALL
)
SELECT stores.site_nbr, cats.ah5_cd, coalesce(s.sales, 0) AS sales, CASE WHEN coalesce(s.sales, 0) > 0 THEN 1 ELSE 0 END AS carried
FROM stores CROSS JOIN cats LEFT JOIN s ON s.site_nbr = stores.site_nbr AND s.ah5_cd = cats.ah5_cd
