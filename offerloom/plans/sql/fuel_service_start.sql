-- first week whose trailing five-week fuel sales reach 10,000
WITH b AS (SELECT DISTINCT * FROM baskets), l AS (SELECT DISTINCT * FROM basket_lines WHERE sales_ctgry_cd = '01'),
f AS (
  SELECT b.site_nbr, b.purch_dt + CAST(6 - CAST(dayofweek(b.purch_dt) AS INTEGER) AS INTEGER) AS week_end, l.extended_prc_amt
  FROM l JOIN (SELECT DISTINCT purch_hdr_id, site_nbr, purch_dt FROM b) b USING (purch_hdr_id)
), w AS (SELECT site_nbr, week_end, coalesce(sum(extended_prc_amt), 0) AS s FROM f GROUP BY ALL),
t AS (
  SELECT a.site_nbr, a.week_end, sum(x.s) AS trail FROM w a JOIN w x ON a.site_nbr = x.site_nbr AND x.week_end BETWEEN a.week_end - 28 AND a.week_end GROUP BY ALL
)
SELECT site_nbr, min(week_end) AS first_fuel_week, min(CASE WHEN trail >= 10000 THEN week_end END) AS fuel_start_week FROM t GROUP BY site_nbr
