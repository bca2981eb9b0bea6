-- distinct coarse categories bought in-store in the trailing year
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
x AS (SELECT lb.mbrshp_sid, lb.purch_dt, cur.ah4_cd FROM lb JOIN cur USING (article_nbr) WHERE (lb.sales_ctgry_cd = '03' AND lb.sales_qty > 0 AND lb.qty_in_units > 0) AND cur.ah4_cd IS NOT NULL AND lb.mbrshp_sid IS NOT NULL)
SELECT s.mbrshp_sid, s.week_end, count(DISTINCT x.ah4_cd) AS categories_52
FROM spine s LEFT JOIN x ON x.mbrshp_sid = s.mbrshp_sid AND x.purch_dt > s.week_end - 364 AND x.purch_dt <= s.week_end
WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL
