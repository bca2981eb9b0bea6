-- weekly and trailing coupon redemptions, savings and clips
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), em AS (SELECT DISTINCT mbrshp_nbr, mbrshp_sid FROM members),
pay AS (SELECT b.mbrshp_sid, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end, count(*) AS tr, -sum(p.sales_pymt_amt) AS ts
        FROM (SELECT DISTINCT * FROM payments) p JOIN b USING (purch_hdr_id) WHERE b.mbrshp_sid IS NOT NULL AND p.tender_type_cd IN ('PCPN', 'ECPN') GROUP BY ALL),
ln AS (SELECT mbrshp_sid, week_end, count(CASE WHEN discount_type_cd IN ('ZPAP','ZCOU','ZCLP') THEN 1 END) AS lr,
        coalesce(sum(CASE WHEN discount_type_cd IN ('ZPAP','ZCOU','ZCLP') THEN reduction_amt END), 0) AS ls,
        count(CASE WHEN discount_type_cd IN ('ZCOU','ZCLP') THEN 1 END) AS dr FROM lb WHERE mbrshp_sid IS NOT NULL GROUP BY ALL),
cl AS (SELECT em.mbrshp_sid, (CAST(date_trunc('week', CAST(c.event_ts AS DATE) + 1) AS DATE) + 5) AS week_end, count(*) AS clips FROM (SELECT DISTINCT * FROM coupon_clips) c JOIN em ON trim(c.loyalty_nbr) = em.mbrshp_nbr WHERE lower(trim(c.eventtype)) = 'clip' GROUP BY ALL),
wk AS (SELECT s.mbrshp_sid, s.week_end, coalesce(pay.tr, 0) AS tender_redemptions, CAST(coalesce(pay.ts, 0) AS DOUBLE) AS tender_savings,
        coalesce(ln.lr, 0) AS line_redemptions, coalesce(ln.ls, 0) AS line_savings, coalesce(ln.dr, 0) AS digital_redemptions, coalesce(cl.clips, 0) AS clips
       FROM spine s LEFT JOIN pay USING (mbrshp_sid, week_end) LEFT JOIN ln USING (mbrshp_sid, week_end) LEFT JOIN cl USING (mbrshp_sid, week_end))
SELECT * FROM (SELECT *,
  sum(tender_redemptions + line_redemptions) OVER w AS redemptions_52, sum(tender_savings + line_savings) OVER w AS savings_52, sum(clips) OVER w AS clips_52
  FROM wk WINDOW w AS (PARTITION BY mbrshp_sid ORDER BY week_end ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) WHERE week_end >= DATE '2018-07-07'
