-- paper coupon label and prior trips per member-week
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
x AS (SELECT lb.*, cur.ah1_desc FROM lb LEFT JOIN cur USING (article_nbr) WHERE lb.mbrshp_sid IS NOT NULL),
d AS (SELECT mbrshp_sid, purch_dt, purch_hdr_id,
        max(CASE WHEN sales_ctgry_cd = '03' AND sales_qty > 0 AND ah1_desc IS NOT NULL AND ah1_desc NOT IN ('GROCERY', 'FRESH') THEN 1 ELSE 0 END) AS nf,
        max(CASE WHEN discount_type_cd IN ('ZCOU', 'ZCLP') THEN 1 ELSE 0 END) AS oc, max(CASE WHEN discount_type_cd = 'ZPAP' THEN 1 ELSE 0 END) AS pp FROM x GROUP BY ALL)
SELECT s.mbrshp_sid, s.week_end,
  CASE WHEN s.week_end + 63 <= DATE '2019-06-29' THEN CAST(coalesce(max(CASE WHEN d.pp = 1 AND d.purch_dt BETWEEN s.week_end + 35 AND s.week_end + 63 THEN 1 END), 0) AS INTEGER) END AS label,
  count(DISTINCT CASE WHEN d.nf = 1 AND d.purch_dt BETWEEN s.week_end - 181 AND s.week_end THEN d.purch_hdr_id END) AS nonfood_trips,
  count(DISTINCT CASE WHEN d.oc = 1 AND d.purch_dt BETWEEN s.week_end - 181 AND s.week_end THEN d.purch_hdr_id END) AS coupon_trips
FROM spine s LEFT JOIN d ON d.mbrshp_sid = s.mbrshp_sid AND d.purch_dt BETWEEN s.week_end - 181 AND s.week_end + 63 GROUP BY s.mbrshp_sid, s.week_end
