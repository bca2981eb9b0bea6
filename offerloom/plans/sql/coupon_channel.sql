-- coupon channel from offers redeemed in the trailing 26 weeks
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
r AS (SELECT DISTINCT mbrshp_sid, purch_dt, offer_id, discount_type_cd FROM lb WHERE discount_type_cd IN ('ZPAP', 'ZCOU') AND offer_id IS NOT NULL AND mbrshp_sid IS NOT NULL),
x AS (SELECT s.mbrshp_sid, s.week_end, count(DISTINCT CASE WHEN r.offer_id IS NOT NULL THEN (r.offer_id, r.discount_type_cd) END) AS n,
        count(DISTINCT CASE WHEN r.discount_type_cd = 'ZPAP' THEN r.offer_id END) AS paper
      FROM spine s LEFT JOIN r ON r.mbrshp_sid = s.mbrshp_sid AND r.purch_dt > s.week_end - 182 AND r.purch_dt <= s.week_end WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL)
SELECT mbrshp_sid, week_end, CASE WHEN n > 0 THEN CAST(paper AS DOUBLE) / n END AS paper_share,
  CASE WHEN n = 0 THEN 'none' WHEN CAST(paper AS DOUBLE) / n > 0.9 THEN 'paper' WHEN 1 - CAST(paper AS DOUBLE) / n > 0.9 THEN 'digital' ELSE 'dual' END AS channel
FROM x
