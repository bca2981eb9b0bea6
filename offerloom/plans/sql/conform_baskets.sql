-- distinct basket headers from 2017-01-01 stamped with their week
SELECT DISTINCT purch_hdr_id, mbrshp_sid, site_nbr, purch_dt, sales_channel_id, tot_sales_amt, tax_amt, purchase_tm,
       purch_dt + CAST(6 - CAST(dayofweek(purch_dt) AS INTEGER) AS INTEGER) AS week_end
FROM baskets WHERE purch_dt IS NOT NULL AND purch_dt >= DATE '2017-01-01'
