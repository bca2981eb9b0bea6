-- basket offer of the first tier above the average basket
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
), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), sw AS (SELECT s.mbrshp_sid, s.week_end, coalesce(wa.trips, 0) AS trips, coalesce(wa.spend, 0) AS spend, coalesce(wa.shop_days, 0) AS shop_days FROM spine s LEFT JOIN wa USING (mbrshp_sid, week_end)),
rt AS (SELECT mbrshp_sid, week_end, sum(trips) OVER w52 AS trips_52, sum(spend) OVER w52 AS spend_52,
       sum(CASE WHEN trips > 0 THEN 1 ELSE 0 END) OVER w52 / 52.0 AS p,
       sum(trips) OVER (PARTITION BY mbrshp_sid ORDER BY week_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS trips_4,
       sum(trips) OVER (PARTITION BY mbrshp_sid ORDER BY week_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trips_12,
       sum(trips) OVER (PARTITION BY mbrshp_sid ORDER BY week_end ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS trips_26
       FROM sw WINDOW w52 AS (PARTITION BY mbrshp_sid ORDER BY week_end ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)),
now AS (SELECT * FROM rt WHERE week_end = DATE '2019-06-29'),
ab AS (SELECT mbrshp_sid, CASE WHEN trips_52 = 0 OR p < 0.08 THEN 0.0 ELSE spend_52 / trips_52 END AS avg_basket FROM now),
bo AS (SELECT DISTINCT cpn_nbr, cpn_dollar_threshold, cpn_dollar_off FROM offers WHERE experiment_id = 9008 AND cpn_type = 'basket' AND cpn_dollar_threshold IS NOT NULL),
tiers AS (SELECT cpn_dollar_threshold AS tier, min(cpn_nbr) AS cpn_nbr FROM bo GROUP BY 1),
pick AS (SELECT ab.mbrshp_sid, ab.avg_basket, min(t.tier) AS tier FROM ab JOIN tiers t ON t.tier > ab.avg_basket GROUP BY ALL)
SELECT pick.mbrshp_sid, pick.avg_basket, pick.tier, tiers.cpn_nbr FROM pick JOIN tiers USING (tier)
