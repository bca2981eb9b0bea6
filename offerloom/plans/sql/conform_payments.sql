-- distinct payments with the basket's member, store, date and week
WITH b AS (SELECT DISTINCT purch_hdr_id, mbrshp_sid, site_nbr, purch_dt FROM (SELECT DISTINCT * FROM baskets))
SELECT p.purch_hdr_id, p.purch_pymt_seq_id, b.mbrshp_sid, b.site_nbr, b.purch_dt, b.purch_dt + CAST(6 - CAST(dayofweek(b.purch_dt) AS INTEGER) AS INTEGER) AS week_end,
       p.tender_type_cd, p.cpn_nbr, p.sales_pymt_amt
FROM (SELECT DISTINCT * FROM payments) p JOIN b USING (purch_hdr_id)
