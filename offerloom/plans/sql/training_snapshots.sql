-- mailed members at each past campaign's decision week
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
),
camp AS (SELECT DISTINCT experiment_id, inhome_date, (inhome_date - 21) - CAST((dayofweek(inhome_date - 21) + 1) % 7 AS INTEGER) AS dw FROM past_assignments),
ml AS (SELECT DISTINCT experiment_id, member AS mbrshp_sid FROM past_assignments WHERE mail_flag = 1),
sn AS (SELECT ml.experiment_id, ml.mbrshp_sid, camp.dw, camp.inhome_date FROM ml JOIN camp USING (experiment_id)
       JOIN (SELECT DISTINCT mbrshp_sid, mbrshp_exp_dt FROM members) m USING (mbrshp_sid) WHERE m.mbrshp_exp_dt >= camp.dw),
f AS (SELECT sn.experiment_id, sn.mbrshp_sid, sn.dw, sn.inhome_date, coalesce(sum(wa.spend), 0) AS spend_52, coalesce(sum(wa.trips), 0) AS trips_52
      FROM sn LEFT JOIN wa ON wa.mbrshp_sid = sn.mbrshp_sid AND wa.week_end <= sn.dw AND wa.week_end > sn.dw - 364 GROUP BY ALL),
lab AS (SELECT DISTINCT f.experiment_id, f.mbrshp_sid FROM f JOIN b ON b.mbrshp_sid = f.mbrshp_sid AND b.purch_dt >= f.inhome_date AND b.purch_dt < f.inhome_date + 21),
q AS (SELECT experiment_id, quantile_cont(spend_52, 0.05) AS lo, quantile_cont(spend_52, 0.95) AS hi FROM f GROUP BY 1)
SELECT f.experiment_id, f.mbrshp_sid, f.dw AS decision_week, f.spend_52, f.trips_52, CAST(CASE WHEN lab.mbrshp_sid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS visit
FROM f JOIN q USING (experiment_id) LEFT JOIN lab ON lab.experiment_id = f.experiment_id AND lab.mbrshp_sid = f.mbrshp_sid
WHERE f.spend_52 BETWEEN q.lo AND q.hi
