-- daily payment totals per tender type
WITH b AS (SELECT DISTINCT purch_hdr_id, purch_dt FROM (SELECT DISTINCT * FROM baskets))
SELECT b.purch_dt, p.tender_type_cd, sum(p.sales_pymt_amt) AS amount, count(DISTINCT p.purch_hdr_id) AS baskets, count(*) AS payment_rows
FROM (SELECT DISTINCT * FROM payments) p JOIN b USING (purch_hdr_id) GROUP BY ALL
