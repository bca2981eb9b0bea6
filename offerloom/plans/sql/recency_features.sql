-- last event dates and days since, at each week end
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), bl AS (
  SELECT purch_hdr_id,
    max(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) THEN 1 ELSE 0 END) AS instore,
    sum(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) THEN coalesce(extended_prc_amt, 0) ELSE 0 END) AS instore_sales,
    sum(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) AND discount_type_cd IN ('ZCOU', 'ZPAP') THEN coalesce(reduction_amt, 0) ELSE 0 END) AS instore_red,
    sum(CASE WHEN discount_type_cd IN ('ZCOU', 'ZPAP') THEN coalesce(reduction_amt, 0) ELSE 0 END) AS coupon_red,
    sum(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) THEN qty_in_units ELSE 0 END) AS units,
    sum(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) AND extended_unit_prc_amt > 50 THEN qty_in_units ELSE 0 END) AS units50
  FROM l0 GROUP BY purch_hdr_id
), bf AS (
  SELECT b.purch_hdr_id, b.mbrshp_sid, b.purch_dt, b.site_nbr, b.tot_sales_amt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end,
    coalesce(instore, 0) AS instore, coalesce(instore_sales, 0) AS instore_sales, coalesce(instore_red, 0) AS instore_red,
    coalesce(coupon_red, 0) AS coupon_red, coalesce(units, 0) AS units, coalesce(units50, 0) AS units50
  FROM b LEFT JOIN bl USING (purch_hdr_id) WHERE b.mbrshp_sid IS NOT NULL
), wa AS (
  SELECT mbrshp_sid, week_end, sum(instore) AS trips, count(*) AS transactions,
    count(DISTINCT CASE WHEN instore = 1 THEN purch_dt END) AS shop_days,
    coalesce(sum(tot_sales_amt), 0) + sum(coupon_red) AS spend, sum(instore_sales + instore_red) AS instore_spend,
    sum(units) AS units, sum(units50) AS units_over_50
  FROM bf GROUP BY ALL
), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), em AS (SELECT DISTINCT mbrshp_nbr, mbrshp_sid FROM members), ee AS (SELECT e.*, em.mbrshp_sid FROM (SELECT DISTINCT * FROM email_events) e JOIN em ON CASE WHEN regexp_full_match(trim(e.mbrshp_nbr), '[0-9]{1,11}') THEN lpad(trim(e.mbrshp_nbr), 11, '0') END = em.mbrshp_nbr), cc AS (SELECT c.*, em.mbrshp_sid, CAST(c.event_ts AS DATE) AS clip_date FROM (SELECT DISTINCT * FROM coupon_clips) c JOIN em ON trim(c.loyalty_nbr) = em.mbrshp_nbr WHERE lower(trim(c.eventtype)) = 'clip' AND regexp_full_match(trim(c.loyalty_nbr), '[0-9]{11}')),
ev AS (
  SELECT mbrshp_sid, purch_dt AS d, 'trip' AS k FROM bf WHERE instore = 1
  UNION ALL SELECT mbrshp_sid, purch_dt, 'redeem' FROM lb WHERE discount_type_cd IN ('ZPAP', 'ZCOU') AND mbrshp_sid IS NOT NULL
  UNION ALL SELECT mbrshp_sid, first_open_dt, 'open' FROM ee WHERE first_open_dt IS NOT NULL
  UNION ALL SELECT mbrshp_sid, last_open_dt, 'open' FROM ee WHERE last_open_dt IS NOT NULL
  UNION ALL SELECT mbrshp_sid, clip_date, 'clip' FROM cc
), x AS (
  SELECT s.mbrshp_sid, s.week_end,
    max(CASE WHEN k = 'trip' THEN d END) AS last_trip_dt, max(CASE WHEN k = 'redeem' THEN d END) AS last_redeem_dt,
    max(CASE WHEN k = 'open' THEN d END) AS last_open_dt, max(CASE WHEN k = 'clip' THEN d END) AS last_clip_dt
  FROM spine s LEFT JOIN ev ON ev.mbrshp_sid = s.mbrshp_sid AND ev.d <= s.week_end WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL
)
SELECT mbrshp_sid, week_end,
  last_trip_dt, CAST(week_end - last_trip_dt AS INTEGER) AS days_since_trip,
  last_redeem_dt, CAST(week_end - last_redeem_dt AS INTEGER) AS days_since_redeem,
  last_open_dt, CAST(week_end - last_open_dt AS INTEGER) AS days_since_open,
  last_clip_dt, CAST(week_end - last_clip_dt AS INTEGER) AS days_since_clip
FROM x
