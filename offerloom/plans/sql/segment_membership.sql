-- segment flags at 2019-06-29
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mbrshp_sid, eff_dt ORDER BY mbrshp_hist_sid DESC) AS rn FROM member_history) WHERE rn = 1 AND exp_dt - eff_dt > 0), bl AS (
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
),
s AS (SELECT DISTINCT mbrshp_sid FROM spine),
inf AS (SELECT s.mbrshp_sid, arg_max(h.mbrshp_exp_dt, h.eff_dt) AS exp_if FROM s LEFT JOIN h ON h.mbrshp_sid = s.mbrshp_sid AND h.eff_dt <= DATE '2019-06-29' GROUP BY 1),
m AS (SELECT DISTINCT mbrshp_sid, mbrshp_enrl_dt, mbrshp_exp_dt, CASE WHEN mbrshp_fee_inc = 0 AND upper(trim(mkt_cd)) = 'TRL' THEN 1 ELSE 0 END AS trial FROM members),
tg AS (SELECT inf.mbrshp_sid, CASE WHEN m.mbrshp_exp_dt IS NULL THEN NULL WHEN m.mbrshp_exp_dt < DATE '2019-06-29' THEN 'expired'
          WHEN inf.exp_if - m.mbrshp_enrl_dt < 660 THEN 'new' ELSE 'tenured' END AS g, m.trial FROM inf LEFT JOIN m USING (mbrshp_sid)),
fu AS (SELECT mbrshp_sid, count(DISTINCT purch_hdr_id) AS f FROM lb WHERE sales_ctgry_cd = '01' AND mbrshp_sid IS NOT NULL AND week_end > DATE '2019-06-29' - 364 AND week_end <= DATE '2019-06-29' GROUP BY 1),
rt AS (SELECT mbrshp_sid, sum(trips) AS t, sum(spend) AS sp FROM wa WHERE week_end > DATE '2019-06-29' - 364 AND week_end <= DATE '2019-06-29' GROUP BY 1),
x AS (SELECT tg.mbrshp_sid, CASE WHEN g = 'expired' THEN 1 ELSE 0 END AS expired, CASE WHEN g = 'new' THEN 1 ELSE 0 END AS is_new,
        CASE WHEN g = 'tenured' THEN 1 ELSE 0 END AS tenured, coalesce(tg.trial, 0) AS trial, CASE WHEN fu.f > 0 THEN 1 ELSE 0 END AS fuel,
        CASE WHEN rt.sp / nullif(rt.t, 0) >= 50 THEN 1 ELSE 0 END AS basket_ok FROM tg LEFT JOIN fu USING (mbrshp_sid) LEFT JOIN rt USING (mbrshp_sid))
SELECT *, CASE WHEN tenured = 1 AND trial = 0 AND fuel = 1 AND basket_ok = 1 THEN 1 ELSE 0 END AS in_segment FROM x
