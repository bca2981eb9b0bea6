-- yearly savings per member by source
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)),
per AS (SELECT * FROM lb WHERE purch_dt > DATE '2019-06-29' - 365 AND purch_dt <= DATE '2019-06-29' AND mbrshp_sid IS NOT NULL),
ln AS (SELECT mbrshp_sid, coalesce(sum(CASE WHEN (sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0) THEN coalesce(extended_prc_amt, 0) END), 0) AS ins,
        coalesce(sum(CASE WHEN discount_type_cd IS NOT NULL THEN reduction_amt END), 0) AS disc,
        coalesce(sum(CASE WHEN sales_ctgry_cd = '01' THEN sales_qty END), 0) AS gal FROM per GROUP BY ALL),
pay AS (SELECT b.mbrshp_sid, CAST(-sum(p.sales_pymt_amt) AS DOUBLE) AS tend FROM (SELECT DISTINCT * FROM payments) p JOIN b USING (purch_hdr_id)
        WHERE b.purch_dt > DATE '2019-06-29' - 365 AND b.purch_dt <= DATE '2019-06-29' AND p.tender_type_cd IN ('PCPN', 'ECPN') GROUP BY ALL),
aw AS (SELECT mbrshp_sid, sum(awrd_cert_amt) AS aw FROM (SELECT DISTINCT * FROM awards) WHERE awrd_cert_rdmptn_cd = 'REDEEMED'
       AND awrd_rdmptn_dt > DATE '2019-06-29' - 365 AND awrd_rdmptn_dt <= DATE '2019-06-29' GROUP BY ALL),
x AS (SELECT m.mbrshp_sid,
  CASE WHEN upper(trim(m.rwds_mbr_ind)) = 'Y' THEN 0.2 * coalesce(ln.ins, 0) ELSE 0 END AS reward, coalesce(ln.disc, 0) AS discounts,
  coalesce(pay.tend, 0) AS tenders, CASE WHEN m.mbrshp_type_id = 2 THEN 0.1 * coalesce(ln.gal, 0) ELSE 0 END AS fuel, coalesce(aw.aw, 0) AS awards
  FROM members m LEFT JOIN ln USING (mbrshp_sid) LEFT JOIN pay USING (mbrshp_sid) LEFT JOIN aw USING (mbrshp_sid))
SELECT *, reward + discounts + tenders + fuel + awards AS total FROM x
