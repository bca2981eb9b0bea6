-- trailing-year spend per tender group
WITH b AS (SELECT DISTINCT * FROM baskets), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
p AS (SELECT b.mbrshp_sid, b.purch_dt, upper(trim(p.tender_type_cd)) AS t, p.sales_pymt_amt FROM (SELECT DISTINCT * FROM payments) p JOIN b USING (purch_hdr_id) WHERE b.mbrshp_sid IS NOT NULL)
SELECT s.mbrshp_sid, s.week_end,
  CAST(coalesce(sum(CASE WHEN p.t IN ('CASH') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_cash_52, CAST(coalesce(sum(CASE WHEN p.t IN ('CHEK') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_check_52, CAST(coalesce(sum(CASE WHEN p.t IN ('VISA', 'MCRD', 'AMEX') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_credit_52, CAST(coalesce(sum(CASE WHEN p.t IN ('DEBT', 'EBT') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_debit_52, CAST(coalesce(sum(CASE WHEN p.t IN ('CLUB') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_store_card_52, CAST(coalesce(sum(CASE WHEN p.t IN ('PCPN', 'ECPN') THEN p.sales_pymt_amt END), 0) AS DECIMAL(19,2)) AS spend_coupon_52
FROM spine s LEFT JOIN p ON p.mbrshp_sid = s.mbrshp_sid AND p.purch_dt > s.week_end - 364 AND p.purch_dt <= s.week_end
WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL
