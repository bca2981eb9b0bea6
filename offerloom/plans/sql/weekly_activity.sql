-- weekly member activity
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
)
SELECT * FROM wa
