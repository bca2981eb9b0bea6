-- baskets of the weekly snapshot in force at 2019-07-20
WITH b AS (SELECT DISTINCT purch_hdr_id, mbrshp_sid, site_nbr, purch_dt, tot_sales_amt, purch_dt + CAST(6 - CAST(dayofweek(purch_dt) AS INTEGER) AS INTEGER) AS week_end FROM (SELECT DISTINCT * FROM baskets)),
t AS (
  SELECT coalesce(max(CASE WHEN week_end = DATE '2019-07-20' + CAST(6 - CAST(dayofweek(DATE '2019-07-20') AS INTEGER) AS INTEGER) THEN week_end END),
                  max(CASE WHEN purch_dt <= DATE '2019-07-20' THEN week_end END)) AS target FROM b
)
SELECT b.* FROM b, t WHERE b.week_end = t.target
