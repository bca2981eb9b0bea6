-- weekly fuel and online activity
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)),
d AS (SELECT mbrshp_sid, purch_dt, week_end,
   max(CASE WHEN sales_ctgry_cd = '01' THEN 1 ELSE 0 END) AS fuel, max(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) THEN 1 ELSE 0 END) AS ins FROM lb WHERE mbrshp_sid IS NOT NULL GROUP BY ALL)
SELECT x.mbrshp_sid, x.week_end,
  count(DISTINCT CASE WHEN sales_ctgry_cd = '01' THEN purch_hdr_id END) AS fuel_trips,
  count(DISTINCT CASE WHEN sales_ctgry_cd = '01' THEN purch_dt END) AS fuel_days,
  coalesce(sum(CASE WHEN sales_ctgry_cd = '01' THEN extended_prc_amt END), 0) AS fuel_spend,
  count(DISTINCT CASE WHEN sales_ctgry_cd = '05' THEN purch_hdr_id END) AS online_trips,
  coalesce(sum(CASE WHEN sales_ctgry_cd = '05' THEN extended_prc_amt END), 0) AS online_spend,
  (SELECT count(*) FROM d WHERE d.mbrshp_sid = x.mbrshp_sid AND d.week_end = x.week_end AND d.fuel = 1 AND d.ins = 1) AS dual_days
FROM lb x WHERE x.mbrshp_sid IS NOT NULL GROUP BY ALL
HAVING count(CASE WHEN sales_ctgry_cd IN ('01', '05') THEN 1 END) > 0
