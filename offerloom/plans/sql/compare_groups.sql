-- cell comparison
WITH b AS (SELECT DISTINCT * FROM baskets), base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
mi AS (SELECT member, min(inhome_date) AS d FROM base GROUP BY member),
prior AS (SELECT mi.member, coalesce(sum(b.tot_sales_amt), 0) AS spend, count(b.purch_hdr_id) AS trips
          FROM mi LEFT JOIN b ON b.mbrshp_sid = mi.member AND b.purch_dt >= mi.d - 364 AND b.purch_dt < mi.d GROUP BY mi.member),
r AS (SELECT cell_id, count(DISTINCT member) AS members, count(cpn_nbr) AS impressions, count(DISTINCT CASE WHEN mail_flag = 1 THEN member END) AS mailed FROM base GROUP BY cell_id),
m AS (SELECT DISTINCT cell_id, member FROM base),
s AS (SELECT m.cell_id, avg(coalesce(p.spend, 0)) AS mean_spend, stddev_samp(coalesce(p.spend, 0)) AS sd_spend, sum(p.spend) / nullif(sum(p.trips), 0) AS mean_basket
      FROM m LEFT JOIN prior p USING (member) GROUP BY m.cell_id)
SELECT r.cell_id, members, impressions, mailed, mean_spend, sd_spend, mean_basket FROM r JOIN s USING (cell_id)
